"""Landing archives from a stream. The archives are made up for these tests."""

import datetime as dt
import hashlib
import io
import os
import zipfile

from vitalpanel.streaming import archives

LATIN = "código;1\r\nsem fim de linha: é".encode("latin-1")


def packed(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("__", "/").replace("_csv", ".csv").replace("_CSV", ".CSV"), content)
    return buffer.getvalue()


def test_latest_delivery_stays_and_a_restart_reads_no_archive_again(spark, tmp_path, monkeypatch):
    source, files, unreadable, checkpoint = (str(tmp_path / name) for name in ("source", "files", "unreadable", "checkpoint"))

    def deliver(*rows):
        spark.createDataFrame([(name, "202501", dt.datetime(2025, 2, day), content) for name, day, content in rows],
                              "NO_ARQUIVO string, COMPETENCIA string, DT_ENTREGA timestamp, CONTEUDO binary").write.mode("append").parquet(source)
        archives.land_archives(archives.archive_stream(spark, source), files, unreadable, checkpoint)
        return {r.file_name: (r.NO_ARQUIVO, bytes(r.content)) for r in archives.landed_files(spark, files).collect()}

    damaged = bytearray(packed(a_csv=b"damaged" * 50, b_csv=b"whole"))
    damaged[45] ^= 255
    first = deliver(("v2", 5, packed(deep__a_csv=b"two\n", A_CSV=LATIN, note_txt=b"-")), ("bad", 9, bytes(damaged)), ("none", 9, None),
                    ("cut", 9, packed(a_csv=b"x" * 99)[:60]))
    assert first == {"a.csv": ("v2", b"two\n"), "A.CSV": ("v2", LATIN)}
    assert {r.NO_ARQUIVO for r in spark.read.parquet(unreadable).collect()} == {"bad", "none", "cut"}

    read = []
    land = archives.land_batch
    monkeypatch.setattr(archives, "land_batch", lambda batch, *rest: (read.extend(r[0] for r in batch.select("NO_ARQUIVO").collect()), land(batch, *rest)))
    second = deliver(("v1", 4, packed(a_csv=b"one", empty_csv=b"")), ("v3", 5, packed(A_CSV=b"three")))
    assert second == {"a.csv": ("v2", b"two\n"), "A.CSV": ("v3", b"three"), "empty.csv": ("v1", b"")}
    assert sorted(read) == ["v1", "v3"]


def test_delivery_table_lands_the_newest_copy_of_every_file(spark, data_root, tmp_path):
    spark.conf.set("spark.vitalpanel.lake", str(tmp_path))
    try:
        for folder in ("sf0.001", "odd"):
            data_dir = os.path.join(data_root, folder)
            wanted = {}
            for row in spark.read.parquet(f"{data_dir}/entrega_mensal.parquet").collect():
                try:
                    members = list(archives.csv_members(row.CONTEUDO))
                except archives.UNREADABLE:
                    continue
                for name, content in members:
                    new = (row.DT_ENTREGA, row.NO_ARQUIVO, len(content), hashlib.sha256(content).hexdigest())
                    wanted[row.COMPETENCIA, name] = max(new, wanted.get((row.COMPETENCIA, name), new))
            for _ in range(2):
                got = {(r.YYYYMM, r.file_name): (r.DT_ENTREGA, r.NO_ARQUIVO, r.n_bytes, r.sha256) for r in archives.stream_archives(spark, data_dir).collect()}
                assert got == wanted and got
    finally:
        spark.conf.unset("spark.vitalpanel.lake")


def test_delivery_table_may_be_a_folder_of_files(spark, tmp_path):
    rows = [(name, "202501", dt.datetime(2025, 2, day), packed(a_csv=name.encode(), **{f"{name}_csv": b"own"})) for day, name in ((5, "v1"), (6, "v2"))]
    (spark.createDataFrame(rows, "NO_ARQUIVO string, COMPETENCIA string, DT_ENTREGA timestamp, CONTEUDO binary")
     .repartition(2).write.parquet(f"{tmp_path}/raw/entrega_mensal.parquet"))
    spark.conf.set("spark.vitalpanel.lake", f"{tmp_path}/lake")
    try:
        got = {(r.file_name, r.NO_ARQUIVO) for r in archives.stream_archives(spark, f"{tmp_path}/raw").collect()}
    finally:
        spark.conf.unset("spark.vitalpanel.lake")
    assert got == {("a.csv", "v2"), ("v1.csv", "v1"), ("v2.csv", "v2")}
