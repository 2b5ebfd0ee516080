"""Score cards and standings against plain loops over the rows of a small data folder."""

from collections import defaultdict

import pytest

from creaseflow.operators import cleaning, scorecards, summaries
from creaseflow.plans import jobs
from creaseflow.plans.layers import Layers
from helpers import aliases, deliveries, fills, matches

CREDITED = {"bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"}


@pytest.fixture(scope="module")
def league(spark, data_dir):
    """The clean layer as tables and as rows in ball order."""
    layers = Layers(spark, f"{data_dir}/sf0.001")
    balls = sorted((r.asDict() for r in layers.clean_deliveries.collect()), key=lambda r: (r["match_id"], r["inning"], r["over"], r["ball"]))
    return layers, balls, [r.asDict() for r in layers.clean_matches.collect()]


def innings_of(balls):
    found = defaultdict(list)
    for b in balls:
        found[b["match_id"], b["inning"], b["batting_team_standard"]].append(b)
    return found


def test_innings_progression(league):
    layers, balls, _ = league
    wanted = set()
    for key, own in innings_of(balls).items():
        for over in {b["over"] for b in own}:
            now, so_far = [b for b in own if b["over"] == over], [b for b in own if b["over"] <= over]
            wanted.add((*key, over, *(sum(b[c] for b in rows) for rows in (now, so_far) for c in ("total_runs", "is_wicket"))))
    got = scorecards.innings_progression(layers.clean_deliveries)
    assert set(map(tuple, got.collect())) == wanted and got.count() == len(wanted)


def test_batting_scorecard(league):
    layers, balls, _ = league
    wanted = set()
    for key, own in innings_of(balls).items():
        order = list(dict.fromkeys(b[c] for b in own for c in ("batter", "non_striker", "player_dismissed") if b[c] is not None))
        for place, player in enumerate(order, 1):
            faced = [b for b in own if b["batter"] == player]
            runs, n = sum(b["batsman_runs"] for b in faced), sum(b["extras_type"] != "wides" for b in faced)
            outs = [b for b in own if b["player_dismissed"] == player]
            kind = outs[-1]["dismissal_kind"] if outs else "not out"
            wanted.add((*key, player, place, runs, n, *(sum(b["batsman_runs"] == k for b in faced) for k in (4, 6)),
                        100 * runs / n if n else None, kind, outs[-1]["bowler"] if outs and kind in CREDITED else None,
                        outs[-1]["fielder"] if outs else None))
    assert set(map(tuple, scorecards.batting_scorecard(layers.clean_deliveries).collect())) == wanted


def conceded(b):
    return b["total_runs"] - (b["extra_runs"] if b["extras_type"] in ("byes", "legbyes", "penalty") else 0)


def test_bowling_figures(league, spark, data_dir):
    _, balls, _ = league
    spells, wanted = defaultdict(list), set()
    for b in balls:
        spells[b["match_id"], b["inning"], b["bowling_team_standard"], b["bowler"]].append(b)
    for key, own in spells.items():
        overs = [[b for b in own if b["over"] == over] for over in {b["over"] for b in own}]
        legal, runs = sum(b["legal_ball"] for b in own), sum(map(conceded, own))
        maidens = sum(sum(b["legal_ball"] for b in o) >= 6 and sum(map(conceded, o)) == 0 for o in overs)
        wanted.add((*key, legal, maidens, runs, sum(b["dismissal_kind"] in CREDITED for b in own),
                    *(sum(b["extras_type"] == kind for b in own) for kind in ("wides", "noballs")), 6 * runs / legal if legal else None))
    assert set(map(tuple, jobs.bowling_figures(spark, f"{data_dir}/sf0.001").collect())) == wanted


def test_partnerships(league, spark, data_dir):
    _, balls, _ = league
    wanted = defaultdict(lambda: [0, 0])
    for b in balls:
        if b["batter"] is not None:
            pair = wanted[(b["match_id"], b["inning"], b["batting_team_standard"], *sorted((b["batter"], b["non_striker"])))]
            pair[0] += b["total_runs"]
            pair[1] += b["extras_type"] != "wides"
    got = jobs.partnership_summary(spark, f"{data_dir}/sf0.001").collect()
    assert {tuple(r) for r in got} == {(*key, *own) for key, own in wanted.items()}


def test_phase_scoring(league, spark, data_dir):
    _, balls, _ = league
    wanted = defaultdict(lambda: [0] * 6)
    for b in balls:
        if b["inning"] <= 2 and b["over"] < 20:
            phase = "powerplay" if b["over"] < 6 else "middle" if b["over"] < 15 else "death"
            for side, first in (("batting", 0), ("bowling", 3)):
                own = wanted[b[f"{side}_team_standard"], phase]
                for i, c in enumerate(("total_runs", "legal_ball", "is_wicket")):
                    own[first + i] += b[c]
    rows = {(*key, *own[:3], 6 * own[0] / own[1] if own[1] else None, *own[3:], 6 * own[3] / own[4] if own[4] else None) for key, own in wanted.items()}
    assert {tuple(r) for r in jobs.phase_scoring(spark, f"{data_dir}/sf0.001").collect()} == rows


def plain_standings(balls, games):
    by_match, table = defaultdict(list), {}
    for (match, inning, team), own in innings_of(balls).items():
        by_match[match].append((inning, team, own))
    for m in games:
        if m["match_type"] != "League":
            continue
        for team in (m["team1_standard"], m["team2_standard"]):
            row = table.setdefault((m["season_standard"], team), {"n": [0, 0, 0, 0], "for": [0, 0], "against": [0, 0]})
            won = None if m["winner_standard"] is None else m["winner_standard"] == team
            row["n"] = [a + b for a, b in zip(row["n"], [1, won is True, won is False, m["result"] == "no result"], strict=True)]
            for inning, batting, own in by_match[m["match_id"]] if m["result"] != "no result" else []:
                if inning > 2:
                    continue
                runs, faced = sum(b["total_runs"] for b in own), sum(b["legal_ball"] for b in own)
                if sum(b["is_wicket"] for b in own) >= 10:
                    faced = 6 * m["target_overs"] if inning == 2 and m["target_overs"] is not None else 120
                if inning == 1 and m["method"] == "D/L" and None not in (m["target_runs"], m["target_overs"]):
                    runs, faced = m["target_runs"] - 1, 6 * m["target_overs"]
                side = row["for" if batting == team else "against"]
                side[0] += runs
                side[1] += faced
    rows = {}
    for key, row in table.items():
        (scored, faced), (conceded, bowled) = row["for"], row["against"]
        rate = 6 * scored / faced - 6 * conceded / bowled if faced and bowled else None
        rows[key] = (*row["n"], 2 * row["n"][1] + row["n"][3], rate)
    rank = {key: (r[4], float("-inf") if r[5] is None else round(r[5], 9)) for key, r in rows.items()}
    return {key: (*r, 1 + sum(rank[other] > rank[key] for other in rank if other[0] == key[0])) for key, r in rows.items()}


def as_table(df):
    return {(r.season, r.team): tuple(r)[2:] for r in df.collect()}


def close(got, wanted):
    assert got.keys() == wanted.keys()
    for key, row in wanted.items():
        assert got[key] == (*row[:5], row[5] if row[5] is None else pytest.approx(row[5], abs=1e-9), row[6]), key


def test_points_table(league):
    layers, balls, games = league
    close(as_table(scorecards.points_table(layers.clean_matches, layers.innings_summary)), plain_standings(balls, games))


def test_points_table_with_rain_all_out_and_no_result(spark):
    games = [
        dict(target_runs=60.0, target_overs=10.0, method="D/L", winner="Blues", result="wickets"), dict(id=2, target_runs=9.0, target_overs=20.0),
        dict(id=3, result="no result", winner=None), dict(id=4, result="tie", winner="Reds", super_over="Y", match_type="Final"),
        dict(id=5, team1="Greens", team2="Golds", winner=None, result="no result"),
    ]
    runs = [dict(over=i, total_runs=8) for i in range(12)]
    runs += [dict(inning=2, over=i, total_runs=9, batting_team="Blues", bowling_team="Reds") for i in range(7)]
    runs += [dict(match_id=2, over=i, total_runs=1, is_wicket=1) for i in range(10)]
    runs += [dict(match_id=2, inning=n, over=i, total_runs=0, is_wicket=1, batting_team="Blues", bowling_team="Reds") for n in (2, 3) for i in range(10)]
    runs += [dict(match_id=3, total_runs=30)]
    m = cleaning.clean_matches(matches(spark, games), aliases(spark), fills(spark))
    d = cleaning.clean_deliveries(deliveries(spark, runs), aliases(spark))
    got = as_table(scorecards.points_table(m, summaries.innings_summary(m, d)))
    close(got, plain_standings([r.asDict() for r in d.collect()], [r.asDict() for r in m.collect()]))
    # Reds: 59 runs off the 10 overs of the target and 10 off 20; against them 63 off 7 balls and 0 off 20 overs
    assert got["2012", "Reds"][:5] == (3, 1, 1, 1, 3)
    assert got["2012", "Reds"][5] == pytest.approx(6 * 69 / 180 - 6 * 63 / 127)
    assert got["2012", "Golds"] == (1, 0, 0, 1, 1, None, 3)
