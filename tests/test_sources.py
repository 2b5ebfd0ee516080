"""Readers find columns by name; publishing refuses rows that break a table constraint (rows made up for the tests)."""

import pytest

from creaseflow import schemas
from creaseflow.operators import quality
from creaseflow.sources import tables


PLACES = schemas.struct("venue string, city string, matches long, share double")


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_text_comes_back_unchanged(spark, scratch):
    path = write(f"{scratch}/places.csv", 'city,share,matches,venue\n'
                 'Alpha,0.5,3,"Ground A, ""North"" \\ gate"\n'
                 'NA,NA,,  Ground B \n'
                 '"N/A",1e3,12,"line one\r\nline two, Zürich"\n'
                 '"",,7,nan\n')
    rows = tables.read_csv(spark, path, PLACES).collect()
    assert [tuple(r) for r in rows] == [
        ('Ground A, "North" \\ gate', "Alpha", 3, 0.5), ("  Ground B ", None, None, None),
        ("line one\r\nline two, Zürich", "N/A", 12, 1000.0), ("nan", None, 7, None)]


@pytest.mark.parametrize("header, named", [("venue,city,share", "matches"), ("venue,city,matches,share,extra", "extra")])
def test_csv_with_another_header_is_refused(spark, scratch, header, named):
    with pytest.raises(ValueError, match=named):
        tables.read_csv(spark, write(f"{scratch}/places.csv", header + "\n"), PLACES)


def test_csv_with_a_word_for_a_number_is_refused(spark, scratch):
    path = write(f"{scratch}/places.csv", "venue,city,matches,share\nA,B,three,1\n")
    with pytest.raises(Exception, match="no bigint in column matches: three"):
        tables.read_csv(spark, path, PLACES).collect()


def test_renamed_parquet_column_is_an_error(spark, scratch):
    spark.createDataFrame([("Ground A", "Alpha")], "ground string, city string").write.parquet(f"{scratch}/city_fills.parquet")
    with pytest.raises(ValueError, match="venue"):
        tables.read_table(spark, scratch, "city_fills")


def test_constraints_between_columns(spark):
    columns = "season string, team string, matches_played long, decided_matches long, wins long, losses long, ties long, no_results long"
    rows = [("2012", "Reds", 3, 2, 1, 1, 0, 1), ("2012", "Blues", 4, 2, 1, 1, 0, 1), ("2012", "Greens", 2, 1, 1, 1, 0, 0),
            ("2012", "Golds", 1, 2, 1, 1, 0, 0)]
    report = quality.run_rules(spark.createDataFrame(rows, columns), quality.row_constraints("team_season_summary"))
    assert {r.check_name: (r.issue_count, r.status) for r in report.collect()} == {
        "check:outcomes_add_up": (1, "FAIL"), "check:outcomes_known": (1, "WARN"), "check:decided_add_up": (1, "FAIL")}
