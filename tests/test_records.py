"""Player and team records, feed corrections, samples and exports against plain loops and made-up rows."""

import csv
import datetime
import math
from collections import defaultdict

import pytest

from creaseflow import schemas
from creaseflow.operators import feed, records, sampling
from creaseflow.plans import jobs
from creaseflow.plans.layers import Layers
from creaseflow.sources import exports
from helpers import deliveries, matches

CREDITED = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def balls(spark, root):
    rows = [r.asDict() for r in Layers(spark, root).clean_deliveries.collect()]
    return sorted(rows, key=lambda r: (r["match_id"], r["inning"], r["over"], r["ball"]))


@pytest.fixture(scope="module")
def games(spark, root):
    return {r.match_id: r.asDict() for r in Layers(spark, root).clean_matches.collect()}


def rows_of(df):
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_matchups(spark, root, balls):
    met = defaultdict(list)
    for b in balls:
        if b["batter"] is not None:
            met[b["batter"], b["bowler"]].append(b)
    wanted = set()
    for pair, own in met.items():
        faced, runs = sum(b["extras_type"] != "wides" for b in own), sum(b["batsman_runs"] for b in own)
        dots = sum(b["total_runs"] == 0 and b["extras_type"] not in ("wides", "noballs") for b in own)
        out = sum(b["dismissal_kind"] in CREDITED for b in own)
        wanted.add((*pair, faced, runs, *(sum(b["batsman_runs"] == n for b in own) for n in (4, 6)), dots, out,
                    100 * runs / faced if faced else None, runs / out if out else None))
    assert rows_of(jobs.batter_bowler_matchups(spark, root)) == wanted


def test_venues(spark, root, balls, games):
    totals, grounds, wanted = defaultdict(int), defaultdict(list), set()
    for b in balls:
        if b["inning"] == 1:
            totals[b["match_id"]] += b["total_runs"]
    for m in games.values():
        grounds[m["venue_standard"]].append(m)
    for venue, own in grounds.items():
        first = [totals[m["match_id"]] for m in own if m["match_id"] in totals and m["result"] != "no result"]
        decided, won = (sum(m["result"] in kinds for m in own) for kinds in (("runs", "wickets"), ("wickets",)))
        field = sum(m["toss_decision"] == "field" for m in own)
        wanted.add((venue, len(own), len(first), sum(first) / len(first) if first else None, max(first, default=None), min(first, default=None),
                    decided, won, 100 * won / decided if decided else None, field, 100 * field / len(own)))
    assert rows_of(jobs.venue_scoring_profile(spark, root)) == wanted


def test_head_to_head(spark, root, balls, games):
    found = defaultdict(lambda: [0] * 9)
    for m in games.values():
        a, b = pair = tuple(sorted((m["team1_standard"], m["team2_standard"])))
        decided = m["result"] in ("runs", "wickets")
        new = [1, decided and m["winner_standard"] == a, decided and m["winner_standard"] == b, m["result"] == "tie", m["result"] == "no result"]
        found[pair][:5] = [x + y for x, y in zip(found[pair], new, strict=False)]
    for b in balls:
        pair = tuple(sorted((b["batting_team_standard"], b["bowling_team_standard"])))
        found[pair][5 + pair.index(b["batting_team_standard"])] += b["total_runs"]
        found[pair][7 + pair.index(b["bowling_team_standard"])] += b["dismissal_kind"] in CREDITED
    assert rows_of(jobs.head_to_head(spark, root)) == {(*pair, *own) for pair, own in found.items()}


def test_dismissal_breakdown(spark, root, balls, games):
    found = defaultdict(lambda: dict.fromkeys(("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"), 0))
    for b in balls:
        own = found[games[b["match_id"]]["season_standard"], b["bowler"]]
        if b["dismissal_kind"] in own:
            own[b["dismissal_kind"]] += 1
    got = jobs.dismissal_breakdown_by_bowler(spark, root)
    assert rows_of(got) == {(*key, *own.values(), sum(own.values())) for key, own in found.items()}
    summary = Layers(spark, root).bowling_summary.select("season", "bowler", "wickets")
    assert rows_of(got.select("season", "bowler", "wickets")) == rows_of(summary)


def test_player_team_summary(spark, root, balls, games):
    found, seen, sides = defaultdict(lambda: [0] * 8), defaultdict(set), defaultdict(set)
    for b in balls:
        season, kind = games[b["match_id"]]["season_standard"], b["dismissal_kind"]
        charged = b["total_runs"] - (b["extra_runs"] if b["extras_type"] in ("byes", "legbyes", "penalty") else 0)
        own = {
            "batter": [b["batsman_runs"], b["extras_type"] != "wides", 0, 0, 0, 0, 0, 0], "non_striker": [0] * 8,
            "bowler": [0, 0, b["legal_ball"], charged, kind in CREDITED, kind == "caught and bowled", 0, 0],
            "fielder": [0, 0, 0, 0, 0, kind == "caught", kind == "stumped", kind == "run out"],
        }
        for role, new in own.items():
            if (player := b[role]) is not None:
                team = b["batting_team_standard" if role in ("batter", "non_striker") else "bowling_team_standard"]
                key = season, team, player
                found[key] = [x + y for x, y in zip(found[key], new, strict=True)]
                seen[key].add(b["match_id"])
                sides[player, b["match_id"]].add(team)
    shared = {player for (player, _), teams in sides.items() if len(teams) > 1}
    assert shared
    assert rows_of(jobs.player_team_summary(spark, root)) == {(*k, len(seen[k]), *own, k[2] in shared) for k, own in found.items()}


def plain_expectation(balls):
    innings, worth = defaultdict(list), defaultdict(list)
    for b in balls:
        if b["inning"] == 1:
            innings[b["match_id"]].append(b)
    states = {}
    for match, own in innings.items():
        legal = wickets = 0
        states[match] = []
        for i, b in enumerate(own):
            state = legal, wickets
            if state not in states[match]:
                worth[state].append(sum(x["total_runs"] for x in own[i:]))
            states[match].append(state)
            legal, wickets = legal + (b["extras_type"] not in ("wides", "noballs")), wickets + b["is_wicket"]
    mean = {state: sum(x) / len(x) for state, x in worth.items()}
    found = defaultdict(lambda: [0, 0, 0.0])
    for match, own in innings.items():
        values = [*(mean[s] for s in states[match]), 0]
        for b, now, then in zip(own, values, values[1:], strict=False):
            for role in ("batter", "bowler"):
                if b[role] is not None:
                    row = found[role, b[role]]
                    row[:] = row[0] + 1, row[1] + b["total_runs"], row[2] + now - then
    return found


def test_runs_against_expectation(spark, root, balls):
    got, wanted = {(r.role, r.player): list(r)[2:] for r in jobs.runs_against_expectation(spark, root).collect()}, plain_expectation(balls)
    assert got.keys() == wanted.keys()
    assert all(got[key] == pytest.approx(wanted[key], abs=1e-6) for key in wanted)
    bowled = [row for (role, _), row in got.items() if role == "bowler"]
    assert sum(r[1] for r in bowled) == pytest.approx(sum(r[2] for r in bowled))


def test_records_of_unknown_matches_and_nobody(spark):
    balls = deliveries(spark, [dict(match_id=9, batter=None), dict(match_id=9, ball=2, extras_type="wides", extra_runs=1, total_runs=1)])
    balls = balls.selectExpr("*", "batting_team batting_team_standard", "bowling_team bowling_team_standard", "1L legal_ball")
    games = spark.createDataFrame([], schemas.MATCHES_CLEAN)
    assert {(r.season, r.player, r.matches) for r in records.player_team_summary(games, balls).collect()} == {(None, p, 1) for p in "PQX"}
    assert rows_of(records.dismissal_breakdown_by_bowler(games, balls)) == {(None, "X", *[0] * 7)}
    assert rows_of(records.batter_bowler_matchups(balls)) == {("P", "X", *[0] * 6, None, None)}
    assert records.head_to_head(games, balls).count() == records.venue_scoring_profile(games, balls).count() == 0


def messages(spark, rows):
    now = datetime.datetime(2024, 4, 1)
    usual = dict(msg_id=1, received_at=now, event_time=now, match_id=1, inning=1, over=0, ball=1, revision=1, batting_team="Reds",
                 bowling_team="Blues", batter="P", bowler="X", batsman_runs=0, extra_runs=0, extras_type=None, is_wicket=0, dismissal_kind=None)
    return spark.createDataFrame([tuple({**usual, **r}[c] for c in schemas.BALL_FEED.names) for r in rows], schemas.BALL_FEED)


def test_merge_corrections(spark):
    record = deliveries(spark, [
        dict(ball=1, batsman_runs=1, total_runs=1), dict(ball=1, batsman_runs=1, total_runs=1), dict(ball=2, batter=None),
        dict(ball=3, batsman_runs=2, total_runs=2, fielder="F"), dict(ball=4, total_runs=5), dict(ball=6, batter=None),
    ])
    sent = messages(spark, [
        dict(ball=1, batsman_runs=6), dict(ball=2, batter="Z"),  # a first revision changes no runs
        dict(ball=3, revision=2, batsman_runs=4, extra_runs=1, extras_type="noballs"), dict(ball=3, batsman_runs=2),
        dict(ball=3, revision=2, batsman_runs=3, extra_runs=2),
        dict(ball=5, batsman_runs=4, is_wicket=1, dismissal_kind="run out"), dict(ball=6, revision=2, batsman_runs=1),
    ])
    got = {r.ball: r for r in feed.merge_corrections(record, sent).collect()}
    assert {ball: r.change for ball, r in got.items()} == {1: "none", 2: "filled", 3: "corrected", 4: "none", 5: "added", 6: "corrected"}
    assert (got[1].batsman_runs, got[2].batter, got[4].total_runs, got[6].batter) == (1, "Z", 5, "P")
    assert (got[3].batsman_runs, got[3].extra_runs, got[3].total_runs, got[3].extras_type, got[3].fielder) == (4, 2, 6, "noballs", "F")
    assert (got[5].total_runs, got[5].non_striker, got[5].dismissal_kind, got[5].player_dismissed) == (4, None, "run out", None)


def test_merged_feed_leaves_no_difference_in_runs(spark, root):
    merged = jobs.merge_feed_corrections(spark, root)
    assert merged.count() == merged.select(*feed.BALL_KEY).distinct().count()
    again = feed.merge_corrections(merged.drop("change"), Layers(spark, root).ball_feed)
    assert [r.change for r in again.select("change").distinct().collect()] == ["none"]


def test_sample_sizes_are_exact_and_stable(spark):
    rows = [dict(id=i, season="2011" if i < 700 else " 2012 ") for i in range(1000)]
    many = matches(spark, [*rows, *rows[:50]])
    chosen = rows_of(sampling.sample_matches(many))
    assert [sum(season == s for _, season in chosen) for s in ("2011", "2012")] == [7, 3]
    assert chosen == rows_of(sampling.sample_matches(matches(spark, rows[::-1]).repartition(7), 0.01))
    assert chosen != rows_of(sampling.sample_matches(many, seed=2))
    assert sampling.sample_matches(many, 1).count() == 1000 and sampling.sample_matches(many, "0.0011").count() == 2
    with pytest.raises(ValueError):
        sampling.sample_matches(many, 2)


def test_sampled_folder_holds_whole_matches(spark, root, scratch):
    got = {r.match_id: r for r in jobs.sample_dataset(spark, root, "0.3", target=scratch).collect()}
    raw, sample = Layers(spark, root), Layers(spark, scratch)
    for name, key, count in (("raw_matches", "id", "match_rows"), ("raw_deliveries", "match_id", "delivery_rows")):
        whole = [r for r in getattr(raw, name).collect() if r[key] in got]
        assert sorted(map(str, whole)) == sorted(map(str, getattr(sample, name).collect()))
        assert all(own[count] == sum(r[key] == match for r in whole) for match, own in got.items())
    seasons = defaultdict(set)
    for r in raw.raw_matches.collect():
        seasons[r.season.strip()].add(r.id)
    assert len(got) == sum(math.ceil(3 * len(ids) / 10) for ids in seasons.values())


def test_csv_files_read_back_unchanged(spark, scratch):
    texts = ["a,b", 'say "hi"', "back\\slash", 'end\\"', "line\nbreak", "car\rriage", " both ends\t", "Zoë 東京", None, "", "#x", "'", "NULL"]
    rows = [(text, i / 3, datetime.date(2024, 2, 29) if i % 2 else None, i) for i, text in enumerate(texts)]
    report = exports.export_csv(spark, {"odd": spark.createDataFrame(rows, "text string, rate double, day date, n long")}, scratch)
    assert rows_of(report) == {("odd", len(rows), 4, 2 + 7)}
    with open(f"{scratch}/odd.csv", encoding="utf-8", newline="") as file:
        header, *got = csv.reader(file)
    assert header == ["text", "rate", "day", "n"]
    assert {(t, float(rate), day, int(n)) for t, rate, day, n in got} == {(t or "", rate, day.isoformat() if day else "", n) for t, rate, day, n in rows}
    with pytest.raises(FileExistsError):
        exports.export_csv(spark, {"odd": spark.range(1)}, scratch)


def test_dashboard_files_hold_the_summaries(spark, root, scratch):
    report = {r.table_name: r for r in jobs.export_dashboard_files(spark, root, scratch).collect()}
    assert report.keys() == schemas.SUMMARY_SCHEMAS.keys()
    for name, df in Layers(spark, root).summaries().items():
        whole = df.collect()
        with open(f"{scratch}/{name}.csv", encoding="utf-8", newline="") as file:
            header, *got = csv.reader(file)
        assert header == df.columns and len(got) == len(whole) == report[name].row_count
        assert report[name].empty_cells == sum(v is None for r in whole for v in r) == sum(v == "" for r in got for v in r)
