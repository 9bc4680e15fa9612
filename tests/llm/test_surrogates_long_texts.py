"""Long and hostile texts neither stop the search for personal data nor slow it down."""

import time

from tickspark.llm import surrogates

#: Made-up texts of several hundred kilobytes each, and one address after them that has to go.
LONG = {
    "hyphens": "-" * 400_000,
    "letters and hyphens": "a-" * 200_000,
    "domain labels": "a@b" + ".c" * 200_000,
    "hyphenated name": "Mr Ann" + "-Ann" * 100_000,
    "titles": "Mr " * 130_000,
    "digits": "1234 " * 80_000,
    "at signs": "a@" * 200_000,
    "colons": "a:" * 200_000,
}


def test_long_texts(spark):
    docs = spark.createDataFrame([(n, f"{t} write to jo@corp.org") for n, t in LONG.items()], "doc_id string, text string")
    started = time.monotonic()
    rows = surrogates.replace_personal_data(docs, "key").collect()
    assert time.monotonic() - started < 90
    assert len(rows) == len(LONG)
    for row in rows:
        assert row.text.endswith(".example.com") and "jo@corp.org" not in row.text, row.doc_id


def test_introduced_names_and_national_numbers(spark):
    """Made-up people; a place for each in the text stays readable."""
    text = "Hello, my name is John Smith. Call 090-1234-5678 or 0171 555 7713. Best regards,\nJohn Smith"
    docs = spark.createDataFrame([(1, text), (2, "On 2026-01-05 the price was 0.171 555.")], "doc_id long, text string")
    one, two = (r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect())
    for told in ("John", "Smith", "1234-5678", "555 7713"):
        assert told not in one
    assert one.startswith("Hello, my name is ") and two == "On 2026-01-05 the price was 0.171 555."
