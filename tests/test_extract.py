import json
import os

from gridiron.operators import extract as ex
from gridiron.sources.documents import (POOL_SCHEMA, read_game_files, read_json_lines, read_play_pool, read_schedule_files,
                                        write_play_pool)

# A made-up game document: each statistic has distinct yards that identify it.
GAME = {"game_id": "g1", "periods": [
    {"pbp": [
        {"events": [{"statistics": [
            {"stat_type": "rush", "yards": 99, "player": {"id": "r1", "name": "Reese", "position": "RB"}}]}]},
        {},
        {"events": [{}, {"statistics": [
            {"stat_type": "rush", "yards": -3, "player": {"id": "r1", "name": "Reese", "position": "RB"}},
            {"stat_type": "rush", "yards": 4, "player": {"id": "r1", "name": "Reese"}},
            {"stat_type": "pass", "complete": 1, "yards": 20, "touchdown": 1,
             "player": {"id": "q1", "name": "Quinn", "position": "QB"}},
            {"stat_type": "pass", "complete": 0, "yards": 0, "player": {"id": "q1", "name": "Quinn", "position": "QB"}},
            {"stat_type": "pass", "yards": 6, "player": {"id": "q1", "name": "Quinn", "position": "QB"}},
            {"stat_type": "receive", "yards": 21, "touchdown": 1,
             "player": {"id": "w1", "name": "Wren", "position": "WR"}},
            {"stat_type": "receive", "yards": 8, "touchdown": 0, "player": {"id": "w1", "name": "Wren", "position": "WR"}},
            {"stat_type": "receive", "yards": 7, "player": {"id": "t1", "name": "Tate", "position": "TE"}},
            {"stat_type": "receive", "player": {"id": "t1", "name": "Tate", "position": "TE"}},
            {"stat_type": "punt", "yards": 45, "player": {"id": "p1", "name": "Parker", "position": "P"}}]}]}]},
    {"pbp": [
        {"events": [{"statistics": [
            {"stat_type": "rush", "yards": 98, "player": {"id": "r1", "name": "Reese", "position": "RB"}}]}]}]}]}


def games(spark, scratch):
    path = os.path.join(scratch, "game.json")
    with open(path, "w") as fh:
        json.dump(GAME, fh, indent=2)
    return read_game_files(spark, path)


def test_flatten_and_extract(spark, scratch):
    g = games(spark, scratch)
    assert ex.flatten_games(g).count() == 10
    assert ex.flatten_games(g, skip_first=False).count() == 12
    pool = sorted((r["yards"], r["touchdown"]) for r in ex.extract_plays(g).collect())
    assert pool == [(-3, 0), (7, 0), (8, 0), (20, 1), (21, 1)]
    written = sorted((r["yards"], r["touchdown"]) for r in ex.extract_plays(g, as_written=True).collect())
    assert written == [(-3, 0), (7, 0), (20, 1)]


def test_reject_reasons(spark, scratch):
    g = games(spark, scratch)
    rows = ex.flatten_games(g, skip_first=False).groupBy(ex.statistic_reason().alias("r")).count().collect()
    assert {r["r"]: r["count"] for r in rows} == {"setup_entry": 2, "kept": 5, "missing_field": 2,
                                                  "incomplete_pass": 2, "other_type": 1}


def test_pool_csv_round_trip(spark, scratch):
    # Names with commas, quotes and non-ASCII letters, made up for the test.
    rows = [('Quinn, Jr.', "q1", "QB", 20, 1), ('Tate "T"', "t1", "TE", -2, 0), ("Zoë", "z1", "WR", 0, 0)]
    pool = spark.createDataFrame(rows, "player_name STRING, player_id STRING, position STRING, yards INT, touchdown INT")
    path = os.path.join(scratch, "pool")
    write_play_pool(pool, path)
    assert sorted(tuple(r) for r in read_play_pool(spark, path).collect()) == sorted(rows)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header == "player_name,player_id,position,yards,touchdown"


def test_first_week_ids(spark, scratch):
    docs = [{"schedule_id": 1, "weeks": [{"games": [{"id": "g1"}, {"id": "g2"}, {"id": None}]},
                                         {"games": [{"id": "g3"}]}]},
            {"schedule_id": 2, "weeks": []}]
    for i, d in enumerate(docs):
        with open(os.path.join(scratch, f"s{i}.json"), "w") as fh:
            json.dump(d, fh)
    schedules = read_schedule_files(spark, os.path.join(scratch, "s*.json"))
    got = sorted(tuple(r) for r in ex.game_ids_of_first_week(schedules).collect())
    assert got == [(1, "g1"), (1, "g2")]
    listed = sorted(tuple(r) for r in ex.listed_games(schedules).collect())
    assert listed == [(1, "g1"), (1, "g2"), (1, "g3")]


def test_pool_file_keeps_spaces_and_line_breaks(spark, scratch):
    rows = [(" Ab ", "1", "QB", 3, 0), ("two\nlines", "2", "RB", -1, 1), ('say "x", y', "3", "TE", 0, 0)]
    write_play_pool(spark.createDataFrame(rows, POOL_SCHEMA), f"{scratch}/pool")
    assert sorted(map(tuple, read_play_pool(spark, f"{scratch}/pool").collect())) == sorted(rows)


def test_json_lines_are_read_by_schema(spark, scratch):
    with open(f"{scratch}/prices.json", "w") as file:
        file.write('{"price": 50, "player_name": "Zo\\u00eb", "other": 1}\n{"player_name": "Ann"}\n')
    rows = read_json_lines(spark, f"{scratch}/prices.json", "player_name STRING, price BIGINT").collect()
    assert sorted(map(tuple, rows)) == [("Ann", None), ("Zoë", 50)]
