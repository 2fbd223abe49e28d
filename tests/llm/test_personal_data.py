"""Personal data spans against a plain-Python search of the same texts."""

from __future__ import annotations

import random
import re
import time

from clearbook.llm.pii import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10))
               for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def expected(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), order, kind, m.end()))
    return sorted(out)


def search(spark, texts):
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {r.doc_id: r.found for r in rows.collect()}


def test_spans_match_a_plain_search(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(5)
    parts = ["a.b@c.d_e@f.gh", "x@y.z", "@", "+1 (017) 555-7713", "+", "10.0.0.255", "1.2.3.4.5.6.7.8",
             "300.1.1.1", "00012.1.1.1", "4539 1488 0343 6467", "4539148803436467", "378282246310005",
             "1", " ", "-", ".", "é", "😀", "\n", "a" * 50, "9" * 30, "(", ")", "+49 30 1234567."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(600)]
    texts += [None, "", "7" * 60_000, "a" * 60_000 + "@b.c", "😀 x@y.zz", "5 " * 30_000 + "+12 345 678 90"]
    found = search(spark, texts)
    for i, text in enumerate(texts):
        got = [(s.start, s.kind_order, s.kind, s.end) for s in found[i] if s.kind != "iban"]
        assert got == expected(text or ""), repr(text)[:300]


def test_bank_accounts_need_the_right_remainder_and_context_raises_scores(spark):
    # Published example account numbers.
    found = search(spark, ["Konto DE89 3704 0044 0532 0130 00.", "x GB82WEST12345698765432 y",
                           "DE88370400440532013000", "our bank: GB82WEST12345698765432"])
    spans = [[(s.kind, s.span) for s in found[i] if s.kind == "iban"] for i in range(4)]
    assert spans == [[("iban", "DE89 3704 0044 0532 0130 00")], [("iban", "GB82WEST12345698765432")],
                     [], [("iban", "GB82WEST12345698765432")]]
    assert found[3][-1].score > found[1][-1].score


def test_words_on_either_side_raise_or_lower_scores(spark):
    # Numbers are made up for the test.
    found = search(spark, ["see 10.1.2.3 now", "see 10.1.2.3, our server", "server 10.1.2.3", "version 10.1.2.3",
                           "378282246310005 is my card", "378282246310005 is the order"])
    assert [found[i][0].score for i in range(6)] == [0.6, 0.7, 0.7, 0.5, 0.8, 0.6]


def test_many_numbers_in_one_text_take_little_time(spark):
    text = "77," * 40_000 + "10.0.0.1 " * 20_000 + "378282246310005, " * 5_000      # made up for the test
    search(spark, ["10.0.0.1"])
    started = time.monotonic()
    found = search(spark, [text])[0]
    assert time.monotonic() - started < 20
    assert [(s.start, s.kind_order, s.kind, s.end) for s in found] == expected(text)


def test_bank_accounts_end_before_the_words_after_them(spark):
    # Published example account numbers.
    account = "DE89370400440532013000"
    texts = [f"IBAN {account} BIC COBADEFFXXX", f"{account} The rest", f"{account} 2 times",
             "DE89 3704 0044 0532 0130 00 NOW", f"{account} GB82 WEST 1234 5698 7654 32 A", f"{account}2"]
    found = search(spark, texts)
    assert [[s.span for s in found[i] if s.kind == "iban"] for i in range(6)] == [
        [account], [account], [account], ["DE89 3704 0044 0532 0130 00"],
        [account, "GB82 WEST 1234 5698 7654 32"], []]


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, found int, email string")
    assert personal_data(empty).columns == ["doc_id", "found"]
    assert personal_data(empty).count() == 0
