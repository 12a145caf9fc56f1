"""One contact directory from contact sheets that each name their columns in their own way.

A header stands for a contact field if it contains one of the field's words.
The match is made once per file, from its header line, so files with unlike
headers are read as they are and meet only in their contact columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.contacts import clean_email, clean_name, phone_crm
from storelens.functions.parsing import parse_month_first_ntz
from storelens.sources.sheets import BAD_RECORD, import_sheets

# Contact field -> words that mark its header; the first field that matches takes the header.
FIELD_WORDS = {
    "phone": ["phone", "contact", "mobile"],
    "email": ["email", "mail"],
    "name": ["name", "customer"],
    "date": ["date", "time"],
}


def field_of(header: str) -> str | None:
    return next((field for field, words in FIELD_WORDS.items() if any(w in header.lower() for w in words)), None)


def match_headers(headers: list[str]) -> dict[str, str | None]:
    """Every header with the contact field that it gives; of several for one field the leftmost, the others give none."""
    matched: dict[str, str | None] = {}
    for header in headers:
        field = field_of(header)
        matched[header] = None if field in matched.values() else field
    return matched


def contacts_of(sheet: DataFrame, name: str) -> DataFrame:
    """Normalised phone, email, name (empty text where missing) and date of every row of one sheet."""
    headers = {field: header for header, field in match_headers(sheet.columns).items() if field}
    column = {field: F.col(f"`{headers[field]}`") if field in headers else F.lit(None).cast("string") for field in FIELD_WORDS}
    clean = {"name": clean_name, "phone": phone_crm, "email": clean_email}
    return sheet.select(
        F.lit(name).alias("sheet"), *[F.coalesce(f(column[field]), F.lit("")).alias(field) for field, f in clean.items()],
        parse_month_first_ntz(column["date"]).alias("date"),
    )


def contact_directory(sheets: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct name, phone and email over all sheets, rows without any of them left out."""
    contacts = reduce(DataFrame.unionByName, [contacts_of(sheet, name) for name, sheet in sheets.items()])
    return contacts.where("name != '' or phone != '' or email != ''").groupBy("name", "phone", "email").agg(
        F.array_sort(F.collect_set("sheet")).alias("sheets"), F.count(F.lit(1)).alias("records"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


def import_contacts(spark: SparkSession, files: dict[str, tuple[str, str]], target: str) -> DataFrame:
    """Read contact sheets (name to path and separator) and store their directory.

    Below ``target``: ``directory``, which is returned; ``headers``, which says
    for every file and header which field it gave (null: unused); and
    ``records``, all records as read, bad ones with their text.
    """
    import_sheets(spark, files, f"{target}/records")
    sheets = {name: spark.read.parquet(f"{target}/records/{name}").where("good = 'true'").drop("good", BAD_RECORD) for name in files}
    report = [(name, header, field) for name, sheet in sheets.items() for header, field in match_headers(sheet.columns).items()]
    spark.createDataFrame(report, "sheet string, header string, field string").write.parquet(f"{target}/headers")
    contact_directory(sheets).write.parquet(f"{target}/directory")
    return spark.read.parquet(f"{target}/directory")
