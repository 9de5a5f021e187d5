"""Raw CSV ingestion against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelstats import jobs
from panelstats.functions.parsing import MISSING_TOKENS
from panelstats.operators import stats
from panelstats.plans import loads, warehouse
from panelstats.plans.inputs import Inputs
from panelstats.sources import csv_lines
from panelstats.sources.store import Store
from panelstats.sources.tables import RAW_SCHEMAS
from tests.conftest import assert_same_rows, duck, rows_of_spark


def _key(h: str) -> str:
    return re.sub(r"[\s_-]", "", h.strip().lower())


def brute_force_ingest(lines: pd.DataFrame) -> list[tuple]:
    """Line-by-line reading of each file with the csv module."""
    out = []
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        decoded = {int(r.line_no): bytes(r.raw).decode("latin-1") for r in group.itertuples()}
        header = next(csv.reader([decoded[0]]))
        pos = {}
        for i, h in enumerate(header):
            pos.setdefault(_key(h), i)
        for line_no, text in decoded.items():
            if line_no == 0 or not text.strip():
                continue
            fields = next(csv.reader([text]))
            if len(fields) > len(header):
                continue
            row = [name, line_no]
            for std, col in csv_lines.COURSE_HEADERS:
                i = pos.get(_key(std))
                v = fields[i] if i is not None and i < len(fields) else None
                row.append(None if v is None or v in MISSING_TOKENS else v)
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    lines = duck(source).execute("SELECT * FROM course_lines").df()
    expected = sorted(brute_force_ingest(lines), key=lambda r: (r[0], r[1]))
    got = sorted(rows_of_spark(jobs.ingest_course_csv(spark, source)), key=lambda r: (r[0], r[1]))
    assert got == expected


def test_same_rows_whatever_the_split_size(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/course_lines.parquet")
    one = rows_of_spark(csv_lines.ingest(lines.coalesce(1)).drop("line_id"))
    many = rows_of_spark(csv_lines.ingest(lines.repartition(7)).drop("line_id"))
    assert sorted(one, key=str) == sorted(many, key=str)
    narrow = csv_lines.ingest(lines).select("file_name", "line_no", "year").collect()
    assert len(narrow) == len(one)


def test_conform_headers_positions(spark, odd_dir):
    conformed = jobs.conform_headers(spark, odd_dir).collect()
    lines = duck(odd_dir).execute("SELECT * FROM course_lines WHERE line_no = 0").df()
    for r in conformed:
        raw = bytes(lines[lines.file_name == r.file_name].iloc[0].raw).decode("latin-1")
        header = next(csv.reader([raw]))
        if r.position is not None:
            assert header[r.position] == r.raw_header
            std = dict((b, a) for a, b in csv_lines.COURSE_HEADERS)[r.column_name]
            assert _key(r.raw_header) == _key(std)
            assert all(_key(h) != _key(std) for h in header[: r.position])


def test_malformed_and_missing_header(spark):
    # Made-up raw lines for the test: a header missing "Ano", then a quoted
    # decimal comma, a doubled quote, a blank, a long and a short line.
    header = ",".join(h for h, _ in csv_lines.COURSE_HEADERS)
    good = '2021,1,"Escola ""A""",EA,9,AREA,Town,SP,10,8,"1,5",2,3,4,5,3,Presencial'
    rows = [
        ("f1.csv", 0, header.encode("latin-1")),
        ("f1.csv", 1, good.encode("latin-1")),
        ("f1.csv", 2, b""),
        ("f1.csv", 3, (good + ",extra").encode("latin-1")),
        ("f1.csv", 4, b"2021,2"),
        ("f2.csv", 0, header.replace("Ano,", "").encode("latin-1")),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, raw binary")
    counts = {r.file_name: r for r in csv_lines.malformed_lines(df).collect()}
    assert (counts["f1.csv"].blank_lines, counts["f1.csv"].long_lines) == (1, 1)
    assert (counts["f1.csv"].short_lines, counts["f1.csv"].kept_lines) == (1, 2)
    with pytest.raises(csv_lines.HeaderError):
        csv_lines.ingest(df)
    aligned = csv_lines.ingest(df.where(F.col("file_name") == "f1.csv")).orderBy("line_no").collect()
    assert aligned[0].institution_name == 'Escola "A"'
    assert aligned[0].fg_raw == "1,5"
    assert aligned[1].institution_code == "2" and aligned[1].delivery_mode is None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_from_csv_matches_load_sql(spark, request, which):
    source = request.getfixturevalue(which)
    con = duck(source)
    lines = con.execute("SELECT * FROM course_lines").df()
    years = dict(con.execute("SELECT file_name, release_year FROM release_files").fetchall())
    rows = brute_force_ingest(lines)
    rows.sort(key=lambda r: (years.get(r[0]), r[0], r[1]))
    frame = pd.DataFrame(
        [(i, r[0], r[1], *r[2:]) for i, r in enumerate(rows)],
        columns=["row_id", "source_file", "line_no", *csv_lines.ALIGNED_COLUMNS],
    )
    con.register("ingested", frame)
    con.execute("CREATE OR REPLACE TEMP TABLE course_rows_csv AS SELECT * FROM ingested")
    sql = loads.LOAD_COURSE_YEARS_SQL.replace("FROM course_rows", "FROM course_rows_csv")
    got = jobs.load_course_years_from_csv(spark, source)
    expected = con.execute(sql).fetchall()
    assert sorted(rows_of_spark(got), key=str) == sorted([tuple(r) for r in expected], key=str)


def test_files_on_disk_give_the_same_table(spark, small_dir, tmp_path):
    """Files are cut into many blocks, and still number their lines from 0."""
    lines = duck(small_dir).execute("SELECT * FROM course_lines ORDER BY file_name, line_no").df()
    for name, group in lines.groupby("file_name"):
        (tmp_path / name).write_bytes(b"\r\n".join(bytes(raw) for raw in group["raw"]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = csv_lines.read_lines(spark, str(tmp_path)).collect()
        found = rows_of_spark(jobs.read_course_csv(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = [(r.file_name, r.line_no, bytes(r.raw)) for r in lines.itertuples()]
    assert sorted((r.file_name, r.line_no, bytes(r.raw)) for r in read) == sorted(stored)
    expected = rows_of_spark(jobs.ingest_course_csv(spark, small_dir))
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def with_line_breaks(raw: bytes) -> bytes:
    """The text of a file with a line break for each space inside quotes."""
    parts = raw.split(b'"')
    return b'"'.join(part.replace(b" ", b"\n") if i % 2 else part for i, part in enumerate(parts))


@pytest.mark.parametrize("block_rows", [10_000, 7])
def test_line_breaks_inside_quotes_belong_to_the_value(spark, odd_dir, tmp_path, monkeypatch, block_rows):
    """Files cut anywhere, also inside a value, give the records that the csv module reads."""
    lines = duck(odd_dir).execute("SELECT * FROM course_lines ORDER BY file_name, line_no").df()
    expected = []
    for name, group in lines.groupby("file_name"):
        head, *rest = [bytes(raw) for raw in group["raw"]]
        # Made-up values for the test: several breaks in a row, a carriage return and quotes beside breaks.
        rest[5:5] = [b'2021,"a\n\n\nb","x\r\ny","""\n"""', b'"\n"']
        content = head + b"\n" + with_line_breaks(b"\n".join(rest)) + b"\n"
        (tmp_path / name).write_bytes(content)
        records = list(csv.reader(io.StringIO(content.decode("latin-1"), newline="")))
        positions = {}
        for i, header in enumerate(records[0]):
            positions.setdefault(_key(header), i)
        for number, fields in enumerate(records[1:], 1):
            blank = len(fields) < 2 and not "".join(fields).strip(" ")
            if blank or len(fields) > len(records[0]):
                continue
            places = [positions.get(_key(header)) for header, _ in csv_lines.COURSE_HEADERS]
            values = [fields[i] if i is not None and i < len(fields) else None for i in places]
            expected.append((name, number, *[None if v in MISSING_TOKENS else v for v in values]))
    monkeypatch.setattr(stats, "BLOCK_ROWS", block_rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        found = rows_of_spark(jobs.read_course_csv(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum("\n" in str(value) for row in found for value in row) > 10
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_reports_as_text(spark, small_dir, tmp_path):
    counts = {r.report: r.rows for r in jobs.export_reports(spark, small_dir, str(tmp_path), "csv").collect()}
    for name, rows in counts.items():
        (file,) = (tmp_path / "reports" / "csv" / name).glob("*.csv")
        with file.open(encoding="utf-8", newline="") as text:
            assert len(list(csv.reader(text))) == rows + 1 > 1


def school_rows_by_hand(lines: pd.DataFrame) -> pd.DataFrame:
    """School lines read with the csv module, as the wide table that the load SQL reads."""
    found = []
    for name, group in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        texts = [bytes(raw).decode("latin-1") for raw in group["raw"]]
        header = next(csv.reader(texts[:1]))
        loose, exact = [_key(h) for h in header], [h.strip() for h in header]
        data = [next(csv.reader([t])) for t in texts[1:] if t.strip()]
        for fields in [f for f in data if len(f) <= len(header)][:-14]:
            fields = [None if f in MISSING_TOKENS else f for f in fields] + [None] * (len(header) - len(fields))
            row = {"row_id": len(found), "source_file": name, "line_no": len(found)}
            row |= {column: fields[loose.index(_key(h))] for h, column in csv_lines.SCHOOL_HEADERS}
            for year in (2017, 2019, 2021, 2023):
                names = [f"Nota_ideb_{year}", f"Nota_SAEB_{year}_Mat", f"Nota_SAEB_{year}_Port", f"Nota_padronizada_SAEB_{year}"]
                whole = all(n in exact for n in names)
                for n, metric in zip(names, ("score", "math", "language", "standard")):
                    row[f"{metric}_{year}"] = fields[exact.index(n)] if whole else None
            found.append(row)
    return pd.DataFrame(found)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_schools_from_csv_match_load_sql(spark, request, which, tmp_path):
    source = request.getfixturevalue(which)
    con = duck(source)
    rows = school_rows_by_hand(con.execute(f"SELECT * FROM '{source}/school_lines.parquet'").df())
    con.register("by_hand", rows)
    con.execute("CREATE TEMP TABLE school_rows_csv AS SELECT * FROM by_hand")
    sql = loads.LOAD_SCHOOL_YEARS_SQL.replace("school_rows", "school_rows_csv")
    expected = con.execute(sql).fetchall()
    got = rows_of_spark(jobs.load_school_years_from_csv(spark, source, str(tmp_path)))
    assert len(got) > 0
    assert sorted(got, key=str) == sorted([tuple(r) for r in expected], key=str)


def test_later_school_editions_replace_earlier_rows(spark, small_dir, tmp_path):
    """Each edition is loaded by hand; the last one that gives a school and year decides the row."""
    con = duck(small_dir)
    lines = con.execute(f"SELECT * FROM '{small_dir}/school_lines.parquet'").df()
    expected = {}
    for _, group in sorted(lines.groupby("file_name")):
        con.register("by_hand", school_rows_by_hand(group))
        con.execute("CREATE OR REPLACE TEMP TABLE edition_rows AS SELECT * FROM by_hand")
        rows = con.execute(loads.LOAD_SCHOOL_YEARS_SQL.replace("school_rows", "edition_rows")).fetchall()
        expected |= {(row[1], row[3]): row for row in rows}
    found = jobs.merge_school_editions(spark, small_dir, str(tmp_path))
    assert sorted(rows_of_spark(found), key=str) == sorted(expected.values(), key=str)
    last = Inputs(spark, small_dir).raw.school_lines.where(F.col("file_name") == max(lines.file_name))
    again = warehouse.merge_school_edition(spark, Inputs.from_lines(spark, small_dir, school_lines=last), str(tmp_path))
    assert sorted(rows_of_spark(again), key=str) == sorted(expected.values(), key=str)


def school_edition(name: str, *rows: str, header: str = "Código da Escola") -> list[tuple]:
    """The raw lines of a made-up edition for the test, with its footer."""
    metrics = "Nota_ideb_2021,Nota_SAEB_2021_Mat,Nota_SAEB_2021_Port,Nota_padronizada_SAEB_2021"
    texts = [f"{header},Nome da Escola,Rede,Sigla da UF,Nome do Município,{metrics}", *rows, *["note"] * 14]
    return [(n, name, n, text.encode("latin-1")) for n, text in enumerate(texts)]


def save_editions(spark, folder, *editions: list[tuple]) -> str:
    lines = [line for edition in editions for line in edition]
    spark.createDataFrame(lines, RAW_SCHEMAS["school_lines"]).write.parquet(str(folder / "school_lines.parquet"))
    spark.createDataFrame([("SP", "São Paulo")], RAW_SCHEMAS["state_codes"]).write.parquet(str(folder / "state_codes.parquet"))
    return str(folder)


def test_later_school_editions_are_merged_together(spark, tmp_path):
    source = save_editions(
        spark,
        tmp_path,
        school_edition("a.csv", "1,One,Municipal,SP,Alfa,5,1,1,1", "2,Two,Municipal,SP,Alfa,5,1,1,1"),
        school_edition("b.csv", "1,One,Municipal,SP,Beta,6,1,1,1", "1,One,Municipal,SP,Alfa,7,1,1,1"),
        school_edition("c.csv", "1,One,Municipal,SP,,8,1,1,1", "1,One,Municipal,SP,Alfa,9,1,1,1", "3,Three,Municipal,SP,Alfa,4,1,1,1"),
        school_edition("d.csv", "3,Three,Estadual,SP,Gama,,2,2,2"),
    )
    found = jobs.merge_school_editions(spark, source, str(tmp_path / "tables"))
    rows = {(r.school_id, r.network, r.municipality, r.score) for r in found.collect()}
    assert rows == {("1", "Municipal", "Beta", 6.0), ("2", "Municipal", "Alfa", 5.0), ("3", "Estadual", "Gama", None)}
    store = Store(spark, str(tmp_path / "tables"))
    assert {r.municipality for r in store.read("places").collect()} == {"Alfa", "Beta", "Gama"}
    assert store.last_entry()[0] == 2


@pytest.mark.parametrize(
    "broken",
    [
        school_edition("c.csv", "1,One,Municipal,XX,Alfa,8,1,1,1"),
        school_edition("c.csv", "1,One,Municipal,SP,Alfa,,,,"),
        school_edition("c.csv", "1,One,Municipal,SP,Alfa,8,1,1,1", header="Escola"),
    ],
    ids=["state", "empty", "header"],
)
def test_school_editions_before_a_broken_one_are_stored(spark, tmp_path, broken):
    good = [school_edition(f"{name}.csv", f"1,One,Municipal,SP,Alfa,{score},1,1,1") for name, score in (("a", 5), ("b", 6), ("d", 7))]
    source = save_editions(spark, tmp_path, *good, broken)
    with pytest.raises((warehouse.LoadError, csv_lines.HeaderError)):
        jobs.merge_school_editions(spark, source, str(tmp_path / "tables"))
    assert [r.score for r in Store(spark, str(tmp_path / "tables")).read("school_years").collect()] == [6.0]


def test_school_file_without_identity_header_fails(spark):
    # A made-up header for the test, without the school's code.
    rows = [("a.csv", 0, "Nome da Escola,Rede,Sigla da UF,Nome do Município".encode("latin-1"))]
    with pytest.raises(csv_lines.HeaderError):
        csv_lines.ingest_schools(spark.createDataFrame(rows, "file_name string, line_no int, raw binary"))


def test_reports_in_one_text_file(spark, small_dir, tmp_path):
    found = jobs.export_text_reports(spark, small_dir, str(tmp_path)).collect()
    (file,) = (tmp_path / "reports" / "text").glob("*.txt")
    order = list(warehouse.REPORT_TITLES)
    lines = sorted(found, key=lambda r: (order.index(r.report), r.line_no))
    assert file.read_text(encoding="utf-8").splitlines() == [r.line for r in lines]
    ranking = [r.line for r in lines if r.report == "state_ranking"]
    expected = [" | ".join("-" if v is None else str(v) for v in r) for r in jobs.state_ranking(spark, small_dir).collect()]
    assert ranking[0] == warehouse.REPORT_TITLES["state_ranking"] and ranking[2:] == expected
