"""Personal data in invented texts: strict patterns against plain ones, and what the classifier adds."""

from __future__ import annotations

import random
import re

from coolant.llm import personal_data

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub(r"\D", "", match.group())]
            odd = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match.group().split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and sum(odd) % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(1)
    pieces = ["1", "25", "256", "0", ".", ".", "@", "a", "b-", "+", "+1", " ", "-", "(", ")", "4111 1111 1111 1111", "é", "00"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))
        assert personal_data.strict_spans(text) == plain_spans(text), text


def test_long_runs_take_no_quadratic_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "0" * 9000 + ".1.1.1", "+1" + " " * 300_000, "1:" * 100_000):
        list(personal_data.candidates(text, personal_data.strict_spans(text)))


def test_reliabilities_follow_agreement():
    """The first two labelers agree, the third votes at random: it has no say where they are sure."""
    votes = {("card", "+++0"): 50, ("card", "++-0"): 50, ("card", "--+0"): 50, ("card", "---0"): 50}
    found = personal_data.estimate(votes)
    assert found["card", "++-0"] > 0.9 and found["card", "--+0"] < 0.1


# Invented contact data in forms that the strict patterns miss, and texts that only look similar.
PERSONAL = ["write to jane.doe (at) example (dot) com please", "mail john at corp dot org today", "call (0171) 555-7713"]
CLEAN = ["look at this. Then go", "isbn 978-3-16-148410-0", "order no 1234 5678 90123", "at 12:30:45 we met"]


def test_classifier_adds_other_forms_and_leaves_clean_texts_alone(spark, odd_docs):
    usual = [f"mail a{i}@example.com or call +1 (017) 555-{7000 + i} from 10.0.0.{i}" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(PERSONAL + CLEAN + usual)), "doc_id long, text string")
    weights = personal_data.fit(docs)
    found = {r.doc_id: r for r in personal_data.find(docs, weights).collect()}
    assert [bool(found[i].spans) for i in range(7)] == [True] * 3 + [False] * 4
    assert not any(found[i].base for i in range(7))
    assert found[8].base == found[8].spans == "email:5:19,phone:28:45,ip:51:59"
    assert (found[8].n_email, found[8].n_ip, found[8].n_card, found[8].n_phone) == (1, 1, 0, 1)


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    found = personal_data.find(odd_docs, personal_data.fit(odd_docs)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in odd_texts)
    assert personal_data.find(no_docs, personal_data.fit(no_docs)).collect() == []
