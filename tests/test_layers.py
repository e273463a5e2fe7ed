"""Stored layers: versions, control totals after a rerun, and the yearly CSV files."""

from __future__ import annotations

import pytest
from roadrisk.plans import etl, refresh
from roadrisk.sources.layers import read_layer, write_layer
from roadrisk.sources.tables import read_records


def test_layer_version_counts_once_finished(spark, tmp_path):
    path = str(tmp_path / "layer")
    with pytest.raises(FileNotFoundError, match="first-stage"):
        read_layer(spark, path, produced_by="first-stage")
    write_layer(spark.range(3), path)
    folder = write_layer(spark.range(5), path)
    assert read_layer(spark, path).count() == 5
    # made up for the test: a later version whose job was stopped before it finished
    (tmp_path / "layer" / "version=99999999999999999999-stopped").mkdir()
    assert read_layer(spark, path).count() == 5 and "version=" in folder


def test_refresh_reports_matching_totals_and_reruns(spark, small_dir, tmp_path):
    first = refresh.refresh_all_layers(spark, small_dir, str(tmp_path)).orderBy("ordem").collect()
    totals = {r["camada"]: r for r in first}
    assert list(totals) == ["trusted", "analytics", "trechos", "clusters", "prioridade"]
    assert totals["trusted"]["linhas"] == etl.raw_to_trusted(spark, small_dir).count()
    assert len({(totals[n]["acidentes"], totals[n]["mortos"]) for n in ("trusted", "analytics", "trechos")}) == 1
    assert totals["analytics"]["ig_total"] == totals["trechos"]["ig_total"]
    assert totals["trusted"]["ig_total"] is None and totals["clusters"]["mortos"] is None
    refresh.refresh_trusted(refresh.read_reports(spark, small_dir), str(tmp_path))
    assert refresh.control_totals(spark, str(tmp_path)).orderBy("ordem").collect() == first


def _write_csv(path, header, lines):
    rows = [";".join(header)] + [";".join(line[c] for c in header) for line in lines]
    path.write_text("\n".join([*rows, "cortada"]) + "\n", encoding="ISO-8859-1")
    return str(path)


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    # Invented records; some hold line breaks and quotes, and the last line never closes its quote.
    records = [f'{i};"a{i}\n\n""b;\n{i}"' if i % 7 == 0 else f"{i};plain {i}" for i in range(3000)]
    path = tmp_path / "one.csv"
    path.write_text("\n".join([*records, 'stray;"', "after"]) + "\n", encoding="ISO-8859-1")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 5
        got = sorted(r.text for r in read_records(spark, str(path), "ISO-8859-1").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == sorted([*records, 'stray;"', "after"])
