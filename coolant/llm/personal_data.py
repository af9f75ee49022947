"""Personal data in texts: strict patterns, and a span classifier trained on votes instead of labels.

Strict patterns find e-mail addresses, IP addresses, card numbers and telephone numbers. Looser ones
find candidates that people write differently, such as "name at host dot com". Nobody has labelled
those, so four labelers vote on each: whether the form is usual, whether its digits add up, whether a
gazetteer knows a part of it, and what the words before it speak of. Votes can be missing.

Expectation maximisation compares all votes of the corpus and estimates how reliable each labeler is,
and with that how likely each combination of votes means personal data. A classifier trained on these
probabilities looks at the candidate itself and at the words around it, and has the last word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns

KINDS = ("email", "ip", "card", "phone")
LABELERS = 4
BUCKETS = 1 << 12
EXAMPLES = 50  # candidates kept for training, for each kind and combination of votes

# The part of an address from its @ on; what stands before is found by looking back from there.
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_HAS_IP = re.compile(r"[0-9]\.[0-9]")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser patterns, each with a quicker one for what a text must have to be searched.
_LOOSE = {
    "email": (re.compile(r"[(\[]at[)\]]| dot |@", re.I),
              re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?(?:@|\(at\)|\[at\]) ?| at )[\w-]{1,63}+"
                         r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| dot )[\w-]{2,63}+){1,4}(?![\w@])", re.I)),
    "ip": (re.compile(r":[0-9a-f]{0,4}:", re.I),
           re.compile(r"(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){3,7}(?![\w:])", re.I)),
    "card": (re.compile(r"[0-9]{4}[ ./_-]{1,3}[0-9]{4}"),
             re.compile(r"(?<![\w.+])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4,6}){2,3}(?![\w.])")),
    "phone": (re.compile(r"[0-9]{3}[ .-][0-9]{3}"),
              re.compile(r"(?<![\w.+/-])(?:00[1-9][0-9]{0,2}[ .-]?)?\(?0?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,5}(?![\w/-])")),
}
_AT, _DOT = re.compile(r" ?(?:\(at\)|\[at\]| at ) ?", re.I), re.compile(r" ?(?:\(dot\)|\[dot\]| dot ) ?", re.I)

# Gazetteers: common top-level domains, and first digits of card issuers and of telephone numbers.
TOP_LEVEL = frozenset("com org net edu gov info io de fr es uk eu it nl ch at be pl se no dk fi pt us ca au jp kr cn in br mx".split())
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "65")
TRUNK = ("0", "(0", "1", "(")
# Words that speak of such data, and words that speak of other numbers.
CUES = {
    "email": frozenset("mail email e-mail contact write reach address correo courriel kontakt".split()),
    "ip": frozenset("ip ipv6 host server address client login dirección adresse".split()),
    "card": frozenset("card visa mastercard amex credit debit payment tarjeta carte karte".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax ring teléfono téléphone telefon handy".split()),
}
OTHER = frozenset("isbn issn version order invoice page pages chapter volume part no number ref item year score".split())


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = "0246813579"
    return sum(map(int, digits[-1::-2])) % 10 == -sum(int(twice[int(d)]) for d in digits[-2::-2]) % 10


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the strict patterns find, in order."""
    found, last = [], 0
    for match in _HOST.finditer(text) if "@" in text else ():
        at = match.start()
        start = at
        while start > last:  # look back in growing steps, as a local part can have any length
            reach = max(last, start - 64)
            part = _LOCAL.search(text, reach, start).start()
            start = part
            if part > reach:
                break
        if start < at:
            found.append((start, 0, match.end()))
            last = match.end()
    for match in _IP.finditer(text) if _HAS_IP.search(text) else ():
        parts = [p.lstrip("0") or "0" for p in match.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


class Candidate(NamedTuple):
    start: int
    kind: int
    end: int
    votes: str  # a character for each labeler: + (personal), - (not), 0 (no vote)
    clues: str  # form and surroundings, for the classifier


def _vote(yes: bool, no: bool = False) -> str:
    return "+" if yes else "-" if no else "0"


def candidates(text: str, strict: list[tuple[int, int, int]]) -> Iterator[Candidate]:
    """Strict spans, and looser ones that touch none of them, with votes and clues."""
    loose, taken = [], bytearray()
    for kind, name in enumerate(KINDS):
        needed, pattern = _LOOSE[name]
        if not needed.search(text):
            continue
        if not taken:
            taken = bytearray(len(text))
            for start, _, end in strict:
                taken[start:end] = b"x" * (end - start)
        for match in pattern.finditer(text):
            start, end = match.span()
            if not any(taken[start:end]):
                loose.append((start, kind, end))
                taken[start:end] = b"x" * (end - start)
    for group, usual in ((strict, True), (loose, False)):
        for start, kind, end in group:
            span = text[start:end]
            before = re.findall(r"[\w-]+", text[max(0, start - 60):start].lower())[-4:]
            digits = "".join(c for c in span if c in "0123456789")
            if kind == 0:
                plain = _DOT.sub(".", _AT.sub("@", span)).replace(" ", "")
                form, adds_up = _vote(usual or plain.count("@") == 1 and ("@" in span or "dot" in span.lower()), not usual), "0"
                known = _vote(plain.rsplit(".", 1)[-1].lower() in TOP_LEVEL, True)
            elif kind == 1:
                form, adds_up = _vote(usual or span.count(":") >= 5, span.count(":") < 4), "0"
                known = _vote(span.lower().startswith(("2", "fe80", "fd")), not usual)
            elif kind == 2:
                form, adds_up = _vote(usual or len(digits) == 16, len(digits) < 13), _vote(passes_luhn(digits), True)
                known = _vote(digits.startswith(ISSUERS), True)
            else:
                form, adds_up = _vote(usual or len(digits) >= 10), _vote(9 <= len(digits) <= 15, True)
                known = _vote(usual or span.startswith(TRUNK), True)
            cue = _vote(any(w in CUES[KINDS[kind]] for w in before), any(w in OTHER for w in before))
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span))[:40]
            yield Candidate(start, kind, end, form + adds_up + known + cue, " ".join([
                KINDS[kind], f"shape={shape.replace(' ', '_')}", f"digits={len(digits)}", f"form={form}{adds_up}{known}",
                *(f"word={w}" for w in before if w in CUES[KINDS[kind]] or w in OTHER)]))


def estimate(votes: dict[tuple[str, str], int], steps: int = 100) -> dict[tuple[str, str], float]:
    """Probability of being personal for each (kind, votes), from how often each occurs.

    A labeler's reliability is how often it votes each way on personal and on other candidates of a
    kind. At first the majority of votes counts. Counts are smoothed by one vote that labelers are right.
    """
    result = {}
    for kind in KINDS:
        rows = [(v, n) for (k, v), n in votes.items() if k == kind]
        if not rows:
            continue
        cast = np.array([[[c == way for way in "+-0"] for c in v] for v, _ in rows], float)
        number = np.array([n for _, n in rows], float)
        ahead = cast[:, :, 0].sum(1) - cast[:, :, 1].sum(1)
        personal = 1 / (1 + np.exp(-2 * ahead))
        for _ in range(steps):
            logs = []
            for share, right in ((personal, 0), (1 - personal, 1)):
                prior = np.full(3, 0.5)
                prior[right] = 1.5
                counts = np.einsum("r,rlw->lw", number * share, cast) + prior
                logs.append(np.einsum("rlw,lw->r", cast, np.log(counts / counts.sum(1, keepdims=True)))
                            + np.log((number @ share + 1) / (number.sum() + 2)))
            personal = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
        result |= {(kind, v): float(p) for (v, _), p in zip(rows, personal)}
    return result


def _hashed(clues: str) -> list[int]:
    return [zlib.crc32(c.encode()) % BUCKETS for c in clues.split(" ")]


def train(examples: list[tuple[str, float, float]], steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Logistic regression weights from (clues, probability of being personal, weight) rows."""
    weights = np.zeros(BUCKETS)
    if not examples:
        return weights
    x = np.zeros((len(examples), BUCKETS), np.float32)
    for row, (clues, _, _) in zip(x, examples):
        row[_hashed(clues)] = 1
    used = np.flatnonzero(x.any(0))
    x, wanted = x[:, used], np.array([p for _, p, _ in examples])
    importance = np.array([w for _, _, w in examples])
    importance /= importance.sum()
    own = np.zeros(len(used))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ own))
        own -= rate * (x.T @ (importance * (p - wanted)) + 1e-4 * own)
    weights[used] = own
    return weights


def fit(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train the span classifier on the votes over all candidates in ``docs``.

    Votes are counted over the whole table. For each kind and combination of votes, ``EXAMPLES``
    candidates at most are used for training, weighted by the count; a hash of their form picks them.
    """
    columns.prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for text in batch.column(0).to_pylist() for c in candidates(text, strict_spans(text))]
            yield pa.record_batch([pa.array([KINDS[c.kind] for c in found], pa.string()), pa.array([c.votes for c in found], pa.string()),
                                   pa.array([c.clues for c in found], pa.string())], ["kind", "votes", "clues"])

    spans = docs.select(text_col).where(F.col(text_col).rlike("[0-9@:]| dot |[(\\[]at[)\\]]")).mapInArrow(
        run, "kind string, votes string, clues string")
    rows = spans.groupBy("kind", "votes", F.pmod(F.xxhash64("clues"), F.lit(EXAMPLES)).alias("bucket")).agg(
        F.count("*").alias("n"), F.min("clues").alias("clues")).collect()
    votes: dict[tuple[str, str], int] = {}
    for row in rows:
        votes[row.kind, row.votes] = votes.get((row.kind, row.votes), 0) + row.n
    personal = estimate(votes)
    return train(sorted((r.clues, personal[r.kind, r.votes], float(np.log1p(r.n))) for r in rows))


def find(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of each text.

    Columns: the id, the number of strict spans of each kind (n_email, n_ip, n_card, n_phone), base
    (the strict spans) and spans (these and what the classifier adds). Both list kind:start:end in
    code points, end exclusive, by start. Strict spans always stay; spans of different kinds may
    overlap, but added ones touch no other. A null text is empty; repeated rows stay repeated.
    """
    columns.prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    joined = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, all_spans = [], [], []
            for text in batch.column(1).to_pylist():
                strict = strict_spans(text or "")
                known = set(strict)
                added = [c for c in candidates(text or "", strict) if c[:3] not in known
                         and 1 / (1 + np.exp(-sent.value[_hashed(c.clues)].sum())) >= threshold]
                counts.append([sum(s[1] == kind for s in strict) for kind in range(len(KINDS))])
                base.append(joined(strict))
                all_spans.append(joined(sorted([*strict, *(c[:3] for c in added)])))
            yield pa.record_batch([batch.column(0), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))),
                                   pa.array(base, pa.string()), pa.array(all_spans, pa.string())],
                                  [id_col, *(f"n_{kind}" for kind in KINDS), "base", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with a checksum of what the strict patterns find."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find(docs, fit(docs)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
