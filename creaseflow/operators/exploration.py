"""Exploratory analyses of the raw feeds, on raw labels (no aliases merged).

These answer "what is in the data" before cleaning: coverage, raw team and
toss records, scoring and wickets by raw label, player name census and
headline leaders.  Match rows sent twice count once (distinct raw rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, safe_rate, sum_long
from creaseflow.operators.cleaning import distinct_deliveries
from creaseflow.operators.leaderboards import top_k
from creaseflow.operators.profiling import side_by_side

RUN_COLUMNS = ["total_runs", "batsman_runs", "extra_runs"]
PLAYER_ROLES = ["batter", "bowler", "non_striker", "player_dismissed", "fielder"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def league_overview(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    m = raw_matches.distinct()
    one_per_id = m.dropDuplicates(["id"])
    counts = one_per_id.agg(
        F.countDistinct("id").cast("long").alias("matches"),
        count_if(F.col("result") == "tie").alias("ties"),
        count_if(F.col("result") == "no result").alias("no_results"),
        count_if(F.col("super_over") == "Y").alias("super_over_matches"),
        count_if(F.col("method") == "D/L").alias("dl_matches"),
    )
    labels = raw_matches.agg(F.countDistinct("season").cast("long").alias("season_labels"))
    teams = raw_matches.select(F.explode(F.array("team1", "team2")).alias("t")).agg(
        F.countDistinct("t").cast("long").alias("team_names"))
    names = raw_deliveries.select(F.explode(F.array(*PLAYER_ROLES)).alias("p")).unionByName(
        raw_matches.select(F.col("player_of_match").alias("p"))
    ).filter(F.col("p").isNotNull()).agg(F.countDistinct("p").cast("long").alias("players"))
    return side_by_side(counts, labels, teams, names).select(
        "matches", "season_labels", "team_names", "players", "ties", "no_results", "super_over_matches", "dl_matches"
    )


def raw_team_record(raw_matches: DataFrame) -> DataFrame:
    m = raw_matches.distinct()
    p = m.select(F.explode(F.array("team1", "team2")).alias("team"), "winner", "toss_winner")
    g = p.filter(F.col("team").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).cast("long").alias("matches_played"),
        count_if(F.col("winner") == F.col("team")).alias("wins"),
        count_if(F.col("toss_winner") == F.col("team")).alias("toss_wins"),
    )
    return g.withColumns({
        "losses_or_no_result": F.col("matches_played") - F.col("wins"),
        "win_percentage": safe_rate("wins", "matches_played", 100),
    }).select("team", "matches_played", "wins", "toss_wins", "losses_or_no_result", "win_percentage")


def raw_toss_record(raw_matches: DataFrame) -> DataFrame:
    m = raw_matches.distinct().filter(F.col("winner").isNotNull())
    g = m.rollup("season").agg(
        F.grouping("season").alias("__overall"),
        F.count(F.lit(1)).cast("long").alias("decided_matches"),
        count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_wins"),
    )
    # rollup marks its grand-total row; a null season label stays its own group
    return g.select(
        F.when(F.col("__overall") == 1, F.lit(None)).otherwise(F.col("season")).alias("season"),
        "decided_matches", "toss_winner_wins",
        safe_rate("toss_winner_wins", "decided_matches", 100).alias("toss_winner_win_rate_pct"),
    )


def raw_batting_totals(raw_deliveries: DataFrame) -> DataFrame:
    d = distinct_deliveries(raw_deliveries, ["batting_team", *RUN_COLUMNS])
    g = d.rollup("batting_team").agg(
        F.grouping("batting_team").alias("__overall"),
        sum_long("total_runs").alias("total_runs"),
        sum_long("batsman_runs").alias("batter_runs"),
        sum_long("extra_runs").alias("extras"),
        count_if(F.col("batsman_runs") == 4).alias("fours"),
        count_if(F.col("batsman_runs") == 6).alias("sixes"),
    )
    return g.select("batting_team", "total_runs", "batter_runs", "extras", "fours", "sixes")


def season_scoring(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    seasons = raw_matches.select(F.col("id").alias("match_id"), "season").distinct()
    d = distinct_deliveries(raw_deliveries, RUN_COLUMNS).join(seasons, "match_id", "left")
    return d.groupBy("season").agg(
        sum_long("total_runs").alias("total_runs"),
        sum_long("batsman_runs").alias("batter_runs"),
        sum_long("extra_runs").alias("extras"),
    )


def wicket_breakdown(raw_matches: DataFrame, raw_deliveries: DataFrame, k: int = 15) -> DataFrame:
    seasons = raw_matches.select(F.col("id").alias("match_id"), "season").distinct()
    w = distinct_deliveries(raw_deliveries.filter(flags.is_bowler_wicket()), ["bowler", "bowling_team"]).join(seasons, "match_id", "left")
    # one pass: grouping sets over the three dimensions
    gs = w.groupingSets([["bowler"], ["bowling_team"], ["season"]], "bowler", "bowling_team", "season").agg(
        F.grouping_id("bowler", "bowling_team", "season").alias("__gid"),
        F.count(F.lit(1)).cast("long").alias("bowler_wickets"),
    )
    dim = F.when(F.col("__gid") == 3, "bowler").when(F.col("__gid") == 5, "bowling_team").otherwise("season")
    member = F.when(F.col("__gid") == 3, F.col("bowler")).when(F.col("__gid") == 5, F.col("bowling_team")) \
        .otherwise(F.col("season"))
    rows = gs.select(dim.alias("dimension"), member.alias("member"), "bowler_wickets")
    bowlers = top_k(rows.filter(F.col("dimension") == "bowler"),
                    [F.desc("bowler_wickets"), F.asc("member")], k)
    return bowlers.unionByName(rows.filter(F.col("dimension") != "bowler"))


def player_census(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    cells = raw_deliveries.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in PLAYER_ROLES
    ]))).unionByName(raw_matches.select(F.lit("player_of_match").alias("role"), F.col("player_of_match").alias("name")))
    cells = cells.filter(F.col("name").isNotNull()).distinct()
    per_role = cells.groupBy("role").agg(F.count(F.lit(1)).cast("long").alias("unique_names"))
    overall = cells.agg(F.countDistinct("name").cast("long").alias("unique_names")).select(
        F.lit("all").alias("role"), "unique_names")
    return per_role.unionByName(overall)


def player_leaderboard(raw_matches: DataFrame, raw_deliveries: DataFrame, k: int = 15) -> DataFrame:
    d = distinct_deliveries(raw_deliveries, ["batter", "bowler", "batsman_runs", "dismissal_kind"])
    m = raw_matches.distinct()
    bat = top_k(d.filter(F.col("batter").isNotNull()).groupBy(F.col("batter").alias("player"))
                .agg(sum_long("batsman_runs").alias("batter_runs")),
                [F.desc("batter_runs"), F.asc("player")], k)
    bowl = top_k(d.filter(flags.is_bowler_wicket() & F.col("bowler").isNotNull())
                 .groupBy(F.col("bowler").alias("player"))
                 .agg(F.count(F.lit(1)).cast("long").alias("bowler_wickets")),
                 [F.desc("bowler_wickets"), F.asc("player")], k)
    awards = top_k(m.filter(F.col("player_of_match").isNotNull())
                   .groupBy(F.col("player_of_match").alias("player"))
                   .agg(F.count(F.lit(1)).cast("long").alias("player_of_match_awards")),
                   [F.desc("player_of_match_awards"), F.asc("player")], k)
    return bat.join(bowl, "player", "full_outer").join(awards, "player", "full_outer").select(
        "player", "batter_runs", "bowler_wickets", "player_of_match_awards"
    )


def super_over_matches(raw_matches: DataFrame) -> DataFrame:
    return raw_matches.filter(F.col("super_over") == "Y").select(
        "id", "season", "date", "team1", "team2", "result", "winner"
    ).dropDuplicates(["id"])


def key_findings(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    m = raw_matches.distinct()
    d = distinct_deliveries(raw_deliveries, ["batter", "bowler", "batsman_runs", "dismissal_kind"])

    def leader(df: DataFrame, finding: str, subject: str, value: str) -> DataFrame:
        t = top_k(df.filter(F.col(subject).isNotNull() & F.col(value).isNotNull()),
                  [F.desc(value), F.asc(subject)], 1)
        return t.select(F.lit(finding).alias("finding"), F.col(subject).alias("subject"),
                        F.col(value).cast("double").alias("value"))

    apps = m.select(F.explode(F.array("team1", "team2")).alias("team"), "winner").groupBy("team").agg(
        F.count(F.lit(1)).alias("apps"), count_if(F.col("winner") == F.col("team")).alias("wins"))
    parts = [
        leader(m.groupBy("season").agg(F.count(F.lit(1)).alias("n")), "busiest_season", "season", "n"),
        leader(m.groupBy("winner").agg(F.count(F.lit(1)).alias("n")), "most_wins_team", "winner", "n"),
        leader(apps.withColumn("pct", safe_rate("wins", "apps", 100)), "best_win_pct_team", "team", "pct"),
        leader(d.groupBy("batter").agg(F.sum("batsman_runs").alias("n")), "top_batter", "batter", "n"),
        leader(d.filter(flags.is_bowler_wicket()).groupBy("bowler").agg(F.count(F.lit(1)).alias("n")),
               "top_bowler", "bowler", "n"),
        leader(m.groupBy("player_of_match").agg(F.count(F.lit(1)).alias("n")), "most_awards", "player_of_match", "n"),
        leader(m.groupBy("venue").agg(F.count(F.lit(1)).alias("n")), "most_frequent_venue", "venue", "n"),
    ]
    return _union(parts)
