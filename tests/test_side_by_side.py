"""Files and tables are worked on at the same time: here each one waits until another has begun, too."""

import threading

from tidemark.plans import catalogue, silver
from tidemark.session import fresh_folder
from tidemark.sources.lake import Lake
from tidemark.streaming import landing_stream

SPECS = "spec_id long, table_name string, column_name string, rule string, args string, enabled boolean"


def meeting(work):
    both = threading.Barrier(2)

    def wait(*args, **kwargs):
        both.wait(timeout=60)
        return work(*args, **kwargs)
    return wait


def control(spark):
    return (spark.createDataFrame([], SPECS), spark.createDataFrame([], "set_name string, value string"),
            spark.createDataFrame([], "rule_id long, rule_name string, description string, spec string"))


def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name in ("a", "b"):
        (folder / f"{name}.csv").write_text("id,v\n1,x\n2, y \n")
    return folder


def test_a_batch_of_the_stream_loads_its_files_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_stream, "read_file", meeting(landing_stream.read_file))
    lake = Lake(spark, f"{tmp_path}/lake")
    files = [{"path": str(p), "name": p.name, "size": p.stat().st_size, "mtime": 1} for p in landing(tmp_path).iterdir()]
    landing_stream.load_batch(spark, lake, files, 0)
    assert {tuple(r) for r in landing_stream.streamed_bronze_counts(spark, lake).collect()} == {("bronze.a", 2), ("bronze.b", 2)}


def test_layers_of_a_catalogue_are_cleaned_together(spark, monkeypatch):
    monkeypatch.setattr(silver, "clean_table", meeting(silver.clean_table))
    schemas = {layer: f"together_{layer}" for layer in catalogue.SCHEMAS}
    spark.sql(f"CREATE SCHEMA {schemas['bronze']}")
    for name in ("a", "b"):
        folder = fresh_folder(spark, name)
        spark.createDataFrame([(1, "x"), (2, None)], "id long, v string").write.parquet(folder)
        catalogue.name_folder(spark, schemas["bronze"], name, folder)
    catalogue.refresh_layers(spark, Lake(spark, fresh_folder(spark, "lake")), *control(spark), {}, schemas)
    assert {r["table_name"]: r["rows"] for r in catalogue.layer_counts(spark, schemas).filter(f"schema_name = '{schemas['silver']}'").collect()} == {"a": 2, "b": 2}


def test_profile_tells_cells_apart(spark):
    long_text = "x" * 100
    df = spark.createDataFrame([(0.0, long_text, 1, True), (-0.0, long_text + "y", 1, None), (float("nan"), "", None, False), (None, None, 2, None)],
                               "d double, s string, l long, b boolean")
    assert silver._profile(df) == {"d": (1, 2), "s": (1, 3), "l": (1, 2), "b": (2, 2)}


def test_profile_groups_few_columns_of_a_large_table_at_a_time(spark, monkeypatch):
    df = spark.createDataFrame([(k, f"t{k % 3}", None if k % 2 else 0.5, k % 5) for k in range(10)], "a long, b string, c double, d int")
    groupings, count = [], silver._count_cells
    monkeypatch.setattr(silver, "_count_cells", lambda df, places: groupings.append(len(places)) or count(df, places))
    found = {}
    for cells in (1000, 30, 1):
        monkeypatch.setattr(silver, "CELLS_TOGETHER", cells)
        groupings.clear()
        assert silver._profile(df) == {"a": (0, 10), "b": (0, 3), "c": (5, 1), "d": (0, 5)}
        found[cells] = sorted(groupings)
    assert found == {1000: [4], 30: [1, 3], 1: [1, 1, 1, 1]}
