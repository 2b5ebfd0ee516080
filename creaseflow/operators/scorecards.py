"""Match-page tables: the score over by over, batting cards and league standings.

Clean deliveries arrive partitioned by match, and every table here groups by match
first, so none of them shuffles the balls again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, safe_rate, sum_long

INNINGS = ["match_id", "inning", "batting_team"]
#: Legal balls of a full innings, and points for a win and for a match without result.
FULL_INNINGS, WIN_POINTS, NO_RESULT_POINTS = 120, 2, 1


def innings_progression(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets in and after every over of every innings, super overs included."""
    overs = deliveries.groupBy("match_id", "inning", F.col("batting_team_standard").alias("batting_team"), "over").agg(
        sum_long("total_runs").alias("over_runs"), sum_long("is_wicket").alias("over_wickets"))
    so_far = Window.partitionBy(*INNINGS).orderBy("over").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return overs.withColumns({
        "runs": F.sum("over_runs").over(so_far), "wickets": F.sum("over_wickets").over(so_far),
    })


def batting_scorecard(deliveries: DataFrame) -> DataFrame:
    """The batting card of every innings: order of appearance, score, and how the player got out.

    Everyone named as striker, non-striker or dismissed has a line.  The order comes
    from each player's first ball, so only the few players of an innings are sorted.
    """
    def named(player: str, place: int) -> Column:
        return F.struct(F.col(player).alias("player"), F.lit(place).alias("place"))

    roles = F.array(named("batter", 0), named("non_striker", 1), named("player_dismissed", 2))
    seen = deliveries.withColumn("batting_team", F.col("batting_team_standard")).withColumn("role", F.explode(roles))
    batted, out = F.col("role.place") == 0, F.col("role.place") == 2
    credited = F.when(flags.is_bowler_wicket(), F.col("bowler")).alias("bowler")
    lines = seen.where(F.col("role.player").isNotNull()).groupBy(*INNINGS, F.col("role.player").alias("player")).agg(
        F.min(F.struct("over", "ball", "role.place")).alias("first"),
        F.coalesce(sum_long(F.when(batted, F.col("batsman_runs"))), F.lit(0)).alias("runs"),
        count_if(batted & flags.is_faced()).alias("balls_faced"),
        count_if(batted & (F.col("batsman_runs") == 4)).alias("fours"),
        count_if(batted & (F.col("batsman_runs") == 6)).alias("sixes"),
        F.max(F.when(out, F.struct("over", "ball", "dismissal_kind", credited, "fielder"))).alias("last_out"),
    )
    order = Window.partitionBy(*INNINGS).orderBy("first")
    return lines.select(
        *INNINGS, "player", F.row_number().over(order).cast("long").alias("position"), "runs", "balls_faced", "fours", "sixes",
        safe_rate("runs", "balls_faced", 100).alias("strike_rate"),
        F.when(F.col("last_out").isNull(), "not out").otherwise(F.col("last_out.dismissal_kind")).alias("how_out"),
        "last_out.bowler", "last_out.fielder",
    )


def bowling_figures(deliveries: DataFrame) -> DataFrame:
    """The bowling card of every innings; a maiden is an over of six legal balls or more without a run conceded."""
    side = ["match_id", "inning", F.col("bowling_team_standard").alias("bowling_team"), "bowler"]
    overs = deliveries.groupBy(*side, "over").agg(
        sum_long("legal_ball").alias("legal"), sum_long(flags.runs_conceded()).alias("runs"),
        count_if(flags.is_bowler_wicket()).alias("out"), count_if(flags.is_wide()).alias("wide"), count_if(flags.is_no_ball()).alias("no_ball"))
    figures = overs.groupBy("match_id", "inning", "bowling_team", "bowler").agg(
        sum_long("legal").alias("legal_balls"), count_if((F.col("legal") >= 6) & (F.col("runs") == 0)).alias("maidens"),
        sum_long("runs").alias("runs_conceded"), sum_long("out").alias("wickets"), sum_long("wide").alias("wides"),
        sum_long("no_ball").alias("no_balls"))
    return figures.withColumn("economy_rate", safe_rate("runs_conceded", "legal_balls", 6))


def partnership_summary(deliveries: DataFrame) -> DataFrame:
    """Runs, extras included, and balls of every pair of batters in every innings, whoever of them was on strike."""
    pairs = deliveries.where("batter is not null and non_striker is not null").groupBy(
        "match_id", "inning", F.col("batting_team_standard").alias("batting_team"),
        F.least("batter", "non_striker").alias("player_1"), F.greatest("batter", "non_striker").alias("player_2"))
    return pairs.agg(sum_long("total_runs").alias("runs"), count_if(flags.is_faced()).alias("balls"))


def phase_scoring(deliveries: DataFrame) -> DataFrame:
    """Scoring of each team, batting and bowling, by phase of the regular innings."""
    phase = F.when(F.col("over").between(0, 5), "powerplay").when(F.col("over").between(6, 14), "middle").when(F.col("over").between(15, 19), "death")
    counts = {"runs": "total_runs", "balls": "legal_ball", "wickets": "is_wicket"}
    sides = deliveries.where("inning in (1, 2)").groupBy("batting_team_standard", "bowling_team_standard", phase.alias("phase")).agg(
        *(sum_long(c).alias(name) for name, c in counts.items())).where("phase is not null")
    names = {"batting_team_standard": ["runs_scored", "balls_faced", "wickets_lost"],
             "bowling_team_standard": ["runs_conceded", "balls_bowled", "wickets_taken"]}
    zero = F.lit(0).cast("long")
    views = [F.struct(F.col(team).alias("team"), *((F.col(c) if side == team else zero).alias(n)
                                                   for side, own in names.items() for c, n in zip(counts, own, strict=True)))
             for team in names]
    totals = sides.select("phase", F.inline(F.array(*views))).groupBy("team", "phase").agg(
        *(sum_long(n).alias(n) for own in names.values() for n in own))
    return totals.select(
        "team", "phase", "runs_scored", "balls_faced", "wickets_lost", safe_rate("runs_scored", "balls_faced", 6).alias("run_rate"),
        "runs_conceded", "balls_bowled", "wickets_taken", safe_rate("runs_conceded", "balls_bowled", 6).alias("run_rate_conceded"))


def points_table(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """League standings of every season, with net run rates.

    ``innings`` is the innings summary.  A side that is bowled out counts as having
    faced its full innings (in a chase, the overs it was given), and where rain
    changed the target the first innings counts the runs and overs that the target was
    set from.  Super overs decide the winner but not the run rate.
    """
    league = matches.where("match_type = 'League'").select(
        "match_id", F.col("season_standard").alias("season"), F.array("team1_standard", "team2_standard").alias("teams"),
        F.col("winner_standard").alias("winner"), "result", "method", "target_runs", "target_overs")
    given = 6 * F.col("target_overs")
    rain = (F.col("inning") == 1) & flags.is_true(F.col("method") == "D/L") & F.col("target_runs").isNotNull() & given.isNotNull()
    all_out = F.when((F.col("inning") == 2) & given.isNotNull(), given).otherwise(F.lit(float(FULL_INNINGS)))
    counted = innings.where(F.col("inning").isin(1, 2)).drop("season").join(league.where("result <> 'no result'"), "match_id").select(
        "season", "batting_team", "bowling_team",
        F.when(rain, F.col("target_runs") - 1).otherwise(F.col("total_runs")).alias("runs"),
        F.when(rain, given).when(F.col("wickets") >= 10, all_out).otherwise(F.col("legal_balls")).alias("balls"))
    sides = [F.struct(F.col(team).alias("team"), *(F.when(F.lit(k == side), F.col(c)).alias(c + str(k)) for k in (0, 1) for c in ("runs", "balls")))
             for side, team in enumerate(("batting_team", "bowling_team"))]
    rates = counted.select("season", F.inline(F.array(*sides))).groupBy("season", "team").agg(
        (safe_rate(F.sum("runs0"), F.sum("balls0"), 6) - safe_rate(F.sum("runs1"), F.sum("balls1"), 6)).alias("net_run_rate"))

    won = F.col("winner") == F.col("team")
    results = league.select("*", F.explode("teams").alias("team")).groupBy("season", "team").agg(
        F.count("*").alias("played"), count_if(won).alias("wins"), count_if(~won).alias("losses"),
        count_if(F.col("result") == "no result").alias("no_results"))
    results = results.withColumn("points", WIN_POINTS * F.col("wins") + NO_RESULT_POINTS * F.col("no_results"))
    best = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"))
    table = results.join(rates, ["season", "team"], "left").withColumn("position", F.rank().over(best).cast("long"))
    return table.select("season", "team", "played", "wins", "losses", "no_results", "points", "net_run_rate", "position")
