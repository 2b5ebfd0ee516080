"""Career and season records: who did what against whom, where and for which team.

Balls are summed per match first, within the partitions they already have, so only
a few short rows per match and player are shuffled again, however often a name occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.functions import flags
from creaseflow.functions.rates import count_if, safe_rate, sum_long

MATCHUP_INPUT = ["batter", "bowler", "batsman_runs", "total_runs", "extras_type", "dismissal_kind"]
PLAYER_INPUT = ["batting_team_standard", "bowling_team_standard", "batter", "bowler", "non_striker", "fielder",
                "batsman_runs", "total_runs", "extra_runs", "extras_type", "legal_ball", "dismissal_kind"]


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """The record of every batter against every bowler they have faced, super overs included."""
    met = deliveries.where("batter is not null").groupBy("batter", "bowler").agg(
        count_if(flags.is_faced()).alias("balls_faced"), sum_long("batsman_runs").alias("runs"),
        *(count_if(F.col("batsman_runs") == n).alias(name) for n, name in ((4, "fours"), (6, "sixes"))),
        count_if(flags.is_dot()).alias("dot_balls"), count_if(flags.is_bowler_wicket()).alias("dismissals"))
    return met.withColumns({
        "strike_rate": safe_rate("runs", "balls_faced", 100), "batting_average": safe_rate("runs", "dismissals"),
    })


def venue_scoring_profile(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """First-innings totals, success of chases and choice at the toss, by ground."""
    first = deliveries.where("inning = 1").groupBy("match_id").agg(sum_long("total_runs").alias("total"))
    played = matches.join(first, "match_id", "left").withColumn("total", F.when(F.col("result") != "no result", F.col("total")))
    grounds = played.groupBy(F.col("venue_standard").alias("venue")).agg(
        F.count("*").alias("matches"), F.count("total").alias("first_innings"), F.avg("total").alias("average_first_innings"),
        F.max("total").alias("highest_first_innings"), F.min("total").alias("lowest_first_innings"),
        count_if(flags.is_decided()).alias("chases"), count_if(F.col("result") == "wickets").alias("chases_won"),
        count_if(F.col("toss_decision") == "field").alias("chose_to_field"))
    return grounds.select(
        "venue", "matches", "first_innings", "average_first_innings", "highest_first_innings", "lowest_first_innings",
        "chases", "chases_won", safe_rate("chases_won", "chases", 100).alias("chase_win_percentage"),
        "chose_to_field", safe_rate("chose_to_field", "matches", 100).alias("field_percentage"))


def head_to_head(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Results, runs and wickets between each pair of teams; ``team_a`` comes first by code points."""
    pair = ["team_a", "team_b"]
    games = matches.select("match_id", "result", F.col("winner_standard").alias("winner"),
                           F.least("team1_standard", "team2_standard").alias("team_a"),
                           F.greatest("team1_standard", "team2_standard").alias("team_b"))
    won = {f"{team}_wins": count_if(flags.is_decided() & (F.col("winner") == F.col(team))) for team in pair}
    results = games.groupBy(*pair).agg(
        F.count("*").alias("matches"), *(n.alias(name) for name, n in won.items()),
        count_if(F.col("result") == "tie").alias("ties"), count_if(F.col("result") == "no result").alias("no_results"))
    sides = deliveries.groupBy("match_id", F.col("batting_team_standard").alias("batting"), F.col("bowling_team_standard").alias("bowling")).agg(
        sum_long("total_runs").alias("runs"), count_if(flags.is_bowler_wicket()).alias("wickets"))
    scores = sides.join(games, "match_id").groupBy(*pair).agg(
        *(sum_long(F.when(F.col("batting") == F.col(team), F.col("runs"))).alias(f"{team}_runs") for team in pair),
        *(sum_long(F.when(F.col("bowling") == F.col(team), F.col("wickets"))).alias(f"{team}_wickets") for team in pair))
    return results.join(scores, pair, "left").fillna(0)


def dismissal_breakdown_by_bowler(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Credited dismissals of every bowler and season by kind; bowlers without a wicket keep their row."""
    kinds = {kind: kind.replace(" ", "_") for kind in ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")}
    spells = deliveries.groupBy("match_id", "bowler").agg(
        *(count_if(F.col("dismissal_kind") == kind).alias(name) for kind, name in kinds.items()))
    seasons = spells.join(matches.select("match_id", F.col("season_standard").alias("season")), "match_id", "left")
    found = seasons.groupBy("season", "bowler").agg(*(sum_long(name).alias(name) for name in kinds.values()))
    return found.withColumn("wickets", sum((F.col(name) for name in kinds.values()), F.lit(0).cast("long")))


def player_team_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each player did for each team in each season, with names that several people must share.

    ``shared_name`` marks a name that some match of any season records for both teams.
    """
    kind, zero = F.col("dismissal_kind"), F.lit(0).cast("long")
    own = {
        "batter": {"runs": F.col("batsman_runs"), "balls_faced": flags.flag(flags.is_faced())},
        "non_striker": {},
        "bowler": {"legal_balls": F.col("legal_ball"), "runs_conceded": flags.runs_conceded(),
                   "wickets": flags.flag(flags.is_bowler_wicket()), "catches": flags.flag(kind == "caught and bowled")},
        "fielder": {"catches": flags.flag(kind == "caught"), "stumpings": flags.flag(kind == "stumped"),
                    "run_outs": flags.flag(kind == "run out")},
    }
    counts = ["runs", "balls_faced", "legal_balls", "runs_conceded", "wickets", "catches", "stumpings", "run_outs"]

    def role(player: str) -> Column:
        team = "batting_team_standard" if player in ("batter", "non_striker") else "bowling_team_standard"
        return F.struct(F.col(player).alias("player"), F.col(team).alias("team"), *(own[player].get(c, zero).alias(c) for c in counts))

    games = deliveries.select("match_id", F.inline(F.array(*map(role, own)))).where("player is not null").groupBy(
        "match_id", "player", "team").agg(*(sum_long(c).alias(c) for c in counts))
    both_sides = F.count("*").over(Window.partitionBy("match_id", "player")) > 1
    seasons = games.withColumn("shared_name", both_sides).join(
        matches.select("match_id", F.col("season_standard").alias("season")), "match_id", "left")
    players = seasons.groupBy("season", "team", "player").agg(
        F.count("*").alias("matches"), *(sum_long(c).alias(c) for c in counts), F.max("shared_name").alias("shared_name"))
    return players.withColumn("shared_name", F.max("shared_name").over(Window.partitionBy("player")))


def runs_against_expectation(deliveries: DataFrame) -> DataFrame:
    """Runs off each batter's and bowler's first-innings balls beside those that the state of the innings let one expect.

    A state is the number of legal balls bowled and of wickets lost.  It is worth the
    runs still to come, averaged over the innings that reach it; a ball is expected to
    bring what its state is worth more than the next one.
    """
    order = Window.partitionBy("match_id").orderBy("over", "ball")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    balls = deliveries.where("inning = 1").select(
        "match_id", "over", "ball", "batter", "bowler", "total_runs", F.sum("total_runs").over(onward).alias("to_come"),
        F.struct(*(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name)
                   for c, name in ((flags.flag(flags.is_legal()), "legal"), ("is_wicket", "wickets")))).alias("state"))
    balls = balls.withColumn("last", F.lag("state").over(order))
    entered = balls.where(~F.col("state").eqNullSafe(F.col("last")))
    # One row per number of balls and wickets that an innings can reach: no more with more matches.
    worth = F.broadcast(entered.groupBy("state").agg(F.avg("to_come").alias("worth")))
    gained = F.col("worth") - F.coalesce(F.lead("worth").over(order), F.lit(0.0))
    rated = balls.join(worth, "state").withColumn("expected", gained)
    roles = F.array(*(F.struct(F.lit(c).alias("role"), F.col(c).alias("player")) for c in ("batter", "bowler")))
    return rated.select("total_runs", "expected", F.inline(roles)).where("player is not null").groupBy("role", "player").agg(
        F.count("*").alias("balls"), sum_long("total_runs").alias("runs"), F.sum("expected").alias("expected_runs"))
