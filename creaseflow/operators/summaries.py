"""The five summary tables built from the clean layer.

Plan shape: clean deliveries arrive hash-partitioned by ``match_id``; every table
first sums them per match and innings or player, which needs no further shuffle,
and only these few rows are joined to the seasons, never the balls.  Per-player
tables are then shuffled by (season, player), so a player who appears on a large
share of all rows (a hot key) reaches the final aggregate as one small partial
row per map task instead of millions of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow import schemas
from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, safe_rate, sum_long


# Clean delivery columns that each summary reads.
INNINGS_INPUT = ["batting_team_standard", "bowling_team_standard", "legal_ball", "is_legal_delivery", "total_runs",
                 "batsman_runs", "extra_runs", "is_wicket", "dismissal_kind"]
BATTING_INPUT = ["batter", "batsman_runs", "total_runs", "extras_type", "is_legal_delivery", "player_dismissed", "dismissal_kind"]
BOWLING_INPUT = ["bowler", "total_runs", "extra_runs", "extras_type", "is_legal_delivery", "legal_ball", "dismissal_kind"]


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def with_season(matches: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per match and ``keys``, with ``season`` = season_standard of their match (null if missing).

    A match that several rows give the same season counts once for each of them.
    """
    seasons = matches.select("match_id", F.col("season_standard").alias("season"))
    counts = [c for c in sums.columns if c not in ("match_id", *keys)]
    return sums.join(seasons, "match_id", "left").groupBy("season", "match_id", *keys).agg(*(sum_long(c).alias(c) for c in counts))


def innings_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (match, inning, batting team, bowling team), super overs included."""
    legal = F.col("is_legal_delivery")
    agg = deliveries.groupBy(
        "match_id", "inning",
        F.col("batting_team_standard").alias("batting_team"),
        F.col("bowling_team_standard").alias("bowling_team"),
    ).agg(
        F.count(F.lit(1)).alias("recorded_deliveries"),
        sum_long("legal_ball").alias("legal_balls"),
        sum_long("total_runs").alias("total_runs"),
        sum_long("batsman_runs").alias("batsman_runs"),
        sum_long("extra_runs").alias("extra_runs"),
        sum_long("is_wicket").alias("wickets"),
        count_if(flags.is_bowler_wicket()).alias("bowler_wickets"),
        count_if(F.col("batsman_runs") == 4).alias("fours"),
        count_if(F.col("batsman_runs") == 6).alias("sixes"),
        count_if(legal & (F.col("total_runs") == 0)).alias("dot_balls"),
    )
    out = with_season(matches, agg, ["inning", "batting_team", "bowling_team"]).withColumn(
        "illegal_deliveries", F.col("recorded_deliveries") - F.col("legal_balls")
    ).withColumn("run_rate", safe_rate("total_runs", "legal_balls", 6))
    return _conform(out, schemas.INNINGS_SUMMARY)


def match_summary(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """One row per clean match: standard labels, outcome fields, stage, match totals."""
    m = matches.select(
        "match_id",
        F.col("season_standard").alias("season_label"),
        "match_date",
        F.col("city_standard").alias("city"),
        F.col("venue_standard").alias("venue"),
        F.col("team1_standard").alias("team1"),
        F.col("team2_standard").alias("team2"),
        F.col("toss_winner_standard").alias("toss_winner"),
        "toss_decision",
        F.col("winner_standard").alias("winning_team"),
        "result", "result_margin", "player_of_match", "match_type", "super_over", "method",
    )
    decided = flags.is_decided()
    winner = F.col("winning_team")
    m = m.withColumns({
        "match_decided": winner.isNotNull(),
        "toss_winner_is_match_winner": F.when(
            F.col("toss_winner").isNotNull() & winner.isNotNull(), F.col("toss_winner") == winner
        ),
        "losing_team": F.when(decided & (winner == F.col("team1")), F.col("team2"))
        .when(decided & (winner == F.col("team2")), F.col("team1")),
        "win_margin_type": F.when(decided, F.col("result")),
        "match_stage": flags.match_stage(),
    })
    sums = [
        "recorded_deliveries", "legal_balls", "illegal_deliveries", "total_runs",
        "batsman_runs", "extra_runs", "wickets", "bowler_wickets", "fours", "sixes", "dot_balls",
    ]
    totals = innings.groupBy("match_id").agg(
        F.countDistinct("inning").alias("innings_count"),
        *[sum_long(c).alias(f"match_{c}") for c in sums],
    )
    out = m.join(totals, "match_id", "left").withColumn(
        "innings_count", F.coalesce(F.col("innings_count"), F.lit(0))
    )
    return _conform(out, schemas.MATCH_SUMMARY)


def team_participation(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with result and toss flags for that side."""
    p = matches.select(
        "match_id",
        F.col("season_standard").alias("season"),
        F.explode(F.array("team1_standard", "team2_standard")).alias("team"),
        F.col("winner_standard").alias("winner"),
        F.col("toss_winner_standard").alias("toss_winner"),
        "result",
    ).filter(F.col("season").isNotNull() & F.col("team").isNotNull())
    decided = flags.is_decided()
    won = flags.is_true(F.col("winner") == F.col("team"))
    toss_won = flags.is_true(F.col("toss_winner") == F.col("team"))
    return p.withColumns({
        "win": decided & won,
        "loss": decided & ~won,
        "tie": flags.is_true(F.col("result") == "tie"),
        "no_result": flags.is_true(F.col("result") == "no result"),
        "toss_win": toss_won,
        "toss_decided": decided & toss_won,
        "toss_and_win": decided & toss_won & won,
    })


def team_season_summary(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """One row per (season, team): results, toss conversion, runs and wickets both ways.

    Runs and credited wickets come from the innings summary (already one row
    per innings), so this table never rescans the deliveries.
    """
    p = team_participation(matches)
    t = p.groupBy("season", "team").agg(
        F.countDistinct("match_id").alias("matches_played"),
        count_if(F.col("win")).alias("wins"),
        count_if(F.col("loss")).alias("losses"),
        count_if(F.col("tie")).alias("ties"),
        count_if(F.col("no_result")).alias("no_results"),
        count_if(F.col("toss_win")).alias("toss_wins"),
        count_if(F.col("toss_decided")).alias("toss_decided_matches"),
        count_if(F.col("toss_and_win")).alias("toss_match_wins"),
    )
    scored = innings.groupBy("season", F.col("batting_team").alias("team")).agg(
        sum_long("total_runs").alias("total_runs_scored"),
        sum_long("bowler_wickets").alias("total_wickets_lost"),
    )
    conceded = innings.groupBy("season", F.col("bowling_team").alias("team")).agg(
        sum_long("total_runs").alias("total_runs_conceded"),
        sum_long("bowler_wickets").alias("total_wickets_taken"),
    )
    t = t.join(scored, ["season", "team"], "left").join(conceded, ["season", "team"], "left")
    t = t.fillna(0, ["total_runs_scored", "total_wickets_lost", "total_runs_conceded", "total_wickets_taken"])
    t = t.withColumns({
        "decided_matches": F.col("wins") + F.col("losses"),
        "win_percentage": safe_rate("wins", F.col("wins") + F.col("losses"), 100),
        "toss_to_match_win_percentage": safe_rate("toss_match_wins", "toss_decided_matches", 100),
        "average_runs_scored": safe_rate("total_runs_scored", "matches_played"),
        "average_runs_conceded": safe_rate("total_runs_conceded", "matches_played"),
    })
    return _conform(t, schemas.TEAM_SEASON_SUMMARY)


def batting_totals(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per season and player who batted or was dismissed: sums that add up over sets of matches.

    One pass over the deliveries: each ball yields a record for its batter and,
    when it dismisses someone (retired hurt excepted), a record for the
    dismissed player, who may be the non-striker.  Both are aggregated per
    (match, player) on the match partitioning, so the deliveries are shuffled
    once.
    """
    legal = F.col("is_legal_delivery")
    zero = F.lit(0).cast("long")

    def record(player, batted, runs, faced, fours, sixes, dots, out):
        return F.struct(player.alias("player"), batted.cast("long").alias("batted"), runs.cast("long").alias("runs"),
                        faced.alias("faced"), fours.alias("fours"), sixes.alias("sixes"), dots.alias("dots"),
                        out.cast("long").alias("out"))

    as_batter = record(F.col("batter"), F.lit(1), F.col("batsman_runs"), flags.flag(flags.is_faced()),
                       flags.flag(F.col("batsman_runs") == 4), flags.flag(F.col("batsman_runs") == 6),
                       flags.flag(legal & (F.col("total_runs") == 0)), zero)
    dismissed = F.when(
        F.col("player_dismissed").isNotNull() & flags.is_batter_dismissal(),
        record(F.col("player_dismissed"), zero, zero, zero, zero, zero, zero, F.lit(1)),
    )
    rec = deliveries.select("match_id", F.explode(F.array(as_batter, dismissed)).alias("r")) \
        .filter(F.col("r").isNotNull() & F.col("r.player").isNotNull())
    per_match = rec.groupBy("match_id", F.col("r.player").alias("batter")).agg(
        sum_long("r.batted").alias("batted"), sum_long("r.runs").alias("runs"),
        sum_long("r.faced").alias("balls_faced"), sum_long("r.fours").alias("fours"),
        sum_long("r.sixes").alias("sixes"), sum_long("r.dots").alias("dot_balls"), sum_long("r.out").alias("outs"),
    )
    per_match = with_season(matches, per_match, ["batter"]).filter(F.col("season").isNotNull())
    return per_match.groupBy("season", "batter").agg(
        count_if(F.col("batted") > 0).alias("matches"),
        *[sum_long(c).alias(c) for c in ["batted", "runs", "balls_faced", "fours", "sixes", "dot_balls"]],
        sum_long("outs").alias("dismissals"),
    )


def batting_from_totals(totals: DataFrame) -> DataFrame:
    """The batting summary of summed counts; a player dismissed but never batting that season gets no row."""
    b = totals.filter(F.col("batted") > 0).withColumn("boundary_runs", 4 * F.col("fours") + 6 * F.col("sixes"))
    b = b.withColumns({
        "strike_rate": safe_rate("runs", "balls_faced", 100),
        "batting_average": safe_rate("runs", "dismissals"),
        "boundary_percentage": safe_rate("boundary_runs", "runs", 100),
        "dot_ball_percentage": safe_rate("dot_balls", "balls_faced", 100),
    })
    return _conform(b, schemas.BATTING_SUMMARY)


def batting_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (season, batter): runs, balls faced, boundaries, dismissals, rates."""
    return batting_from_totals(batting_totals(matches, deliveries))


BOWLING_COUNTS = ["legal_balls", "runs_conceded", "wickets", "dot_balls", "wides", "no_balls"]


def bowling_totals(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per season and bowler: sums that add up over sets of matches."""
    legal = F.col("is_legal_delivery")
    per_match = deliveries.filter(F.col("bowler").isNotNull()).groupBy("match_id", "bowler").agg(
        sum_long("legal_ball").alias("legal_balls"),
        sum_long(flags.runs_conceded()).alias("runs_conceded"),
        count_if(flags.is_bowler_wicket()).alias("wickets"),
        count_if(legal & (F.col("total_runs") == 0)).alias("dot_balls"),
        count_if(flags.is_wide()).alias("wides"),
        count_if(flags.is_no_ball()).alias("no_balls"),
    )
    per_match = with_season(matches, per_match, ["bowler"]).filter(F.col("season").isNotNull())
    return per_match.groupBy("season", "bowler").agg(
        F.count(F.lit(1)).alias("matches"), *[sum_long(c).alias(c) for c in BOWLING_COUNTS]
    )


def bowling_from_totals(totals: DataFrame) -> DataFrame:
    """The bowling summary of summed counts."""
    b = totals.withColumns({
        "overs_bowled": F.col("legal_balls") / F.lit(6.0),
        "economy_rate": safe_rate("runs_conceded", "legal_balls", 6),
        "dot_ball_percentage": safe_rate("dot_balls", "legal_balls", 100),
    })
    return _conform(b, schemas.BOWLING_SUMMARY)


def bowling_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (season, bowler): legal balls, runs conceded, credited wickets, rates."""
    return bowling_from_totals(bowling_totals(matches, deliveries))
