import random

from storelens.sources.sheets import import_sheets, read_sheet_file


def test_good_and_bad_records(spark, tmp_path):
    # A deliberately damaged export made up for the test.
    lines = ["no,item,note", '1,"shirt, ""blue""\nlarge\r\nsize", kept ', '2,"two\nlines",too,many', '3,"too\nfew"', ",,", '4,\\,"\\"', "", '"","  ",9 ', "5"]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv").write_bytes(b"no,item,note\n6,x,y\n")
    rows = read_sheet_file(spark, str(tmp_path)).collect()
    bad = {'2,"two\nlines",too,many', '3,"too\nfew"', "5"}
    assert {r._bad_record for r in rows} == {None, *bad}
    assert {tuple(r)[:3] for r in rows if r._bad_record is None} == {
        ("1", 'shirt, "blue"\nlarge\r\nsize', " kept "), (None, None, None), ("4", "\\", "\\"), (None, "  ", "9 "), ("6", "x", "y"),
    }


def test_random_fields_come_back(spark, tmp_path):
    rng, want, records = random.Random(8), [], ["a\tb\tc\td"]
    for _ in range(500):
        fields = ["".join(rng.choices(['"', "\t", "\n", ",", " ", "x", "é", "\\", "'"], k=rng.randint(0, 6))) for _ in range(rng.choice([3, 4, 4, 4, 5]))]
        fields[0] = f"k{fields[0]}"
        record = "\t".join('"' + f.replace('"', '""') + '"' if any(c in f for c in '\t"\n') else f for f in fields)
        records.append(record)
        want.append((True, [f or None for f in fields], None) if len(fields) == 4 else (False, None, record))
    (tmp_path / "sheet.tsv").write_bytes("\n".join(records).encode())
    rows = import_sheets(spark, {"sheet": (str(tmp_path / "sheet.tsv"), "\t")}, str(tmp_path / "stored"))
    assert sorted(map(repr, want)) == sorted(repr((r.good, r["values"], r.raw)) for r in rows.collect())
    good = spark.read.parquet(str(tmp_path / "stored" / "sheet")).where("good = 'true'")
    assert good.columns[:4] == ["a", "b", "c", "d"] and good.count() == sum(g for g, _, _ in want)
