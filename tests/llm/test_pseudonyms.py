from __future__ import annotations

import random
import re
from datetime import date

from pyspark.sql import functions as F

from barcast.llm.pseudonyms import feistel, luhn_digit, replace_personal_data


def test_permutation():
    for size in (1, 2, 7, 256, 1000):
        assert sorted(feistel(b"k", "x", v, size) for v in range(size)) == list(range(size))
    assert [feistel(b"k", "x", v, 1000) for v in range(9)] != [feistel(b"l", "x", v, 1000) for v in range(9)]


# All values below are made up for the test.
PRIVATE = ["4111 1111 1111 1111", "4111111111111111", "378282246310005", "DE89 3704 0044 0532 0130 00", "+1 (974) 555-3436", "+4930123456",
           "1999-12-31", "31.12.1999", "123-45-6789", "97.51.17.173", "jo.doe+x@mail4.example.com",
           "04dbebab91ab85687d33eeaaf9ac699e1188f962"]
PUBLIC = ["4111111111111112", "1999-13-31", "300.1.2.3", "000-12-3456", "version 1.2.3", "12345", "a@b", "DE00 3704 0044 0532 0130 00"]


def test_values_keep_format_and_links(spark):
    texts = [f'Note: "{v}" and again: "{v}" é.' for v in PRIVATE + PUBLIC] + [None, "", "no values", "0" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.new for r in docs.select("doc_id", replace_personal_data(F.col("text"), "k").alias("new")).collect()}
    shape = lambda s: re.sub(r"[a-z]", "a", re.sub(r"\d", "a", s))
    for i, value in enumerate(PRIVATE):
        a, b = re.findall(r'"([^"]*)"', out[i].text)
        assert a == b != value and out[i]["values"] == 2, value
        assert value == "97.51.17.173" or shape(a) == shape(value)
        assert out[i].text == texts[i].replace(value, a)
    for i, text in enumerate(texts[len(PRIVATE):], len(PRIVATE)):
        assert out[i].text == text and out[i]["values"] == 0, text
    digits = re.sub(r"\D", "", re.findall(r'"([^"]*)"', out[0].text)[0])
    assert luhn_digit(digits[:-1]) == digits[-1]
    assert digits == re.findall(r'"([^"]*)"', out[1].text)[0]
    date.fromisoformat(re.findall(r'"([^"]*)"', out[6].text)[0])


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", replace_personal_data(F.col("text"), "k").alias("new")).orderBy("doc_id").collect()
    return [r.new for r in rows]


def test_numbers_and_dates_stay_linked_in_any_format(spark):
    # Made up for the test.
    phones = ["+1 (974) 555-3436", "+19745553436", "+1 974 555 3436", "(974) 555-3436", "974-555-3436", "974.555.3436"]
    dates = ["1999-12-31", "31.12.1999", "12/31/1999"]
    out = [r.text for r in replaced(spark, phones + dates)]
    assert {re.sub(r"\D", "", x)[-10:] for x in out[:6]} == {re.sub(r"\D", "", out[1])[1:]} and out[1] != phones[1]
    day = date.fromisoformat(out[6])
    assert out[7:] == [f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}"] and out[6] != dates[0]
    assert replaced(spark, ["+4930123456"])[0].text.startswith("+49")


def test_texts_equal_one_value_at_a_time(spark):
    """A text with many values gives what replacing each of them alone gives."""
    rnd = random.Random(3)
    # The access token comes last in its list; it only counts after an assignment.
    values = PRIVATE[:-1] + PUBLIC
    alone = {v: r.text for v, r in zip(values, replaced(spark, [f'"{v}"' for v in values]))}
    picks = [rnd.choices(values, k=k) for k in (1, 5, 40, 20_000)]
    got = replaced(spark, [" and ".join(f'"{v}"' for v in p) for p in picks])
    assert [r.text for r in got] == [" and ".join(alone[v] for v in p) for p in picks]
    assert [r["values"] for r in got] == [sum(v in PRIVATE for v in p) for p in picks]


def test_empty_table(spark):
    assert replaced(spark, []) == []
