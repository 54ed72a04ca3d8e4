"""The spring-leaders stream: files arriving in batches, and a restart from the checkpoint."""

import datetime as dt

from panelcast.streaming import spring_leaders

SCHEMA = "snapshot_date date, name string, team string, pa long, woba double"


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_does_not_double_count(spark, tmp_path):
    # Invented players for the test; two share a name on one team.
    d1, d2, d3 = dt.date(2026, 2, 24), dt.date(2026, 3, 3), dt.date(2026, 3, 10)
    src = tmp_path / "src"
    _land(spark, [(d1, "Sam Doe", "AAA", 5, .300), (d1, "Al Roe ", "BBB", 7, .250)], str(src))
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    first = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink).collect()}
    assert first["Al Roe"].snapshots == 1 and first["Sam Doe"].pa == 5
    _land(spark, [(d2, "Sam Doe", "AAA", 9, .310), (d2, "Sam Doe", "AAA", 12, .200)], str(src))
    second = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink).collect()}
    assert second["Sam Doe"].pa == 12 and second["Sam Doe"].snapshots == 2
    again = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink).collect()}
    assert again == second
    _land(spark, [(d3, "Al Roe", "BBB", 20, .400)], str(src))
    third = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink).collect()}
    assert third["Al Roe"].snapshots == 2 and third["Al Roe"].pa == 20 and third["Sam Doe"].snapshots == 2


def test_pitching_line_restarts_with_decimal_innings(spark, tmp_path):
    # Invented pitchers for the test; innings in baseball notation (.1 is one out).
    schema = "snapshot_date date, name string, team string, ip double, xfip double"
    d1, d2 = dt.date(2026, 2, 24), dt.date(2026, 3, 3)
    src = tmp_path / "src"

    def land(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(src))

    land([(d1, "Ed Poe", "AAA", 2.1, 3.9), (d1, "Lu Ray", "BBB", 4.2, float("nan"))])
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    line = spring_leaders.PITCHING
    first = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink, line=line).collect()}
    assert abs(first["Ed Poe"].ip - (2 + 1 / 3)) < 1e-12 and first["Lu Ray"].xfip is None
    land([(d2, "Ed Poe", "AAA", 5.0, 4.1)])
    second = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink, line=line).collect()}
    again = {r.player: r for r in spring_leaders.run(spark, str(src), ck, sink, line=line).collect()}
    assert second == again
    assert second["Ed Poe"].ip == 5.0 and second["Ed Poe"].snapshots == 2 and second["Lu Ray"].snapshots == 1


def test_a_file_and_a_folder_of_parts_give_the_same_rows(spark, tmp_path):
    # Invented players for the test.
    rows = [(dt.date(2026, 2, 1 + i % 9), f"Player {i % 17}", "AAA", i, i / 100) for i in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.repartition(4).write.parquet(str(tmp_path / "folder"))
    frame.coalesce(1).write.parquet(str(tmp_path / "one"))
    (file,) = (tmp_path / "one").glob("part-*.parquet")
    found = [sorted(spring_leaders.run(spark, str(source), str(tmp_path / f"ck{i}"), str(tmp_path / f"sink{i}")).collect())
             for i, source in enumerate((file, tmp_path / "folder"))]
    assert found[0] == found[1] and len(found[0]) == 17
