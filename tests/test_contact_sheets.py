import datetime as dt

from storelens.sources.contact_sheets import import_contacts, match_headers


def test_leftmost_header_of_a_field_counts():
    assert match_headers(["Customer", "Contact Name", "MOBILE", "E-mail", "Order Time", "name", "size"]) == {
        "Customer": "name", "Contact Name": "phone", "MOBILE": None, "E-mail": "email", "Order Time": "date", "name": None, "size": None}


def test_sheets_with_unlike_headers_become_one_directory(spark, tmp_path):
    # People made up for the test.
    (tmp_path / "a.csv").write_text('Full Name,Mobile No,E-mail\nrina  DAS,1711-111111,Rina@Example.com \n,,\n"Das, Rina",,\nbad\n')
    (tmp_path / "b.tsv").write_text("entry date\tcustomer email\tcontact\tbuyer name\n03/04/2025\trina@example.com\t+8801711111111\tRina Das\n"
                                    "2025-01-02\tRINA@example.com\t01711111111\tRina Das\nnever\t\t\tOmi\n")
    target = str(tmp_path / "out")
    rows = import_contacts(spark, {"web": (str(tmp_path / "a.csv"), ","), "shop": (str(tmp_path / "b.tsv"), "\t")}, target).collect()
    assert {tuple(map(str, r)) for r in rows} == {
        ("Rina Das", "01711111111", "rina@example.com", "['shop', 'web']", "3", str(dt.datetime(2025, 1, 2)), str(dt.datetime(2025, 3, 4))),
        ("Das, Rina", "", "", "['web']", "1", "None", "None"), ("Omi", "", "", "['shop']", "1", "None", "None"),
    }
    headers = {(r.sheet, r.header, r.field) for r in spark.read.parquet(f"{target}/headers").collect()}
    assert ("shop", "contact", "phone") in headers and ("web", "Full Name", "name") in headers and len(headers) == 7
    assert [r._bad_record for r in spark.read.parquet(f"{target}/records/web").where("good = 'false'").collect()] == ["bad"]
