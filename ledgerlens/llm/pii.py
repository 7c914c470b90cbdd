"""Personal data in texts: fixed formats, and a skip-chain conditional random field for what they miss.

Every mention of a number or an address is a node that is e-mail, IP address,
card, phone or nothing. Matches of the fixed formats are certain. The other
nodes start from how often mentions of their shape are of each kind in the whole
corpus. Neighbours influence each other a little, and mentions of the same
number or name anywhere in the document share a strong potential. Loopy message
passing then settles the labels, so a phone number that is repeated without its
prefix is found too.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged

KINDS = ["email", "ip", "card", "phone"]
#: E-mail is split at the @, and an IP address starts where a run of digits does: no pattern reads a long run more than a few times.
LOCAL, DOMAIN = string.ascii_letters + string.digits + "._%+-", re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
FORMATS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Other ways to write an address or a number; the part before the @ ends at white space.
AFTER, NUMBER = re.compile(r"@\x20?[^\s@]+"), re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){4,}")
#: Log potentials of equal labels: mentions of the same thing, and neighbours within ``NEAR`` characters.
SAME, BESIDE, NEAR, ROUNDS = 4.0, 0.3, 40, 10
#: Added to each label's share of a shape. The log odds against a label, at most log(1 + 1 / SMOOTH) = 3.04 whatever
#: the number of documents, and two neighbours stay below one link to the same thing.
SMOOTH = 0.05
DIGITS, GROUPS = re.compile(r"[^0-9]+"), re.compile("[0-9]+")
NEVER = -1e6  # log potential of a label that a mention can't have


def _passes(kind: str, match: str) -> bool:
    """Whether a match, or any other mention, has the digits that the kind asks for."""
    digits = DIGITS.sub("", match)
    if kind == "ip":
        parts = GROUPS.findall(match)
        return len(parts) == 4 and all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return "@" in match if kind == "email" else 9 <= len(digits) <= 15


def addresses(text: str, after: re.Pattern[str], local: str | None = None) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``after``, which starts with @, and the characters in front of it.

    Those are a run of ``local`` characters, or by default a word and perhaps a space.
    """
    at, free = text.find("@"), 0  # free: end of the last match or the last @
    while at >= 0:
        before = text[free:at]
        if local:
            start = free + len(before.rstrip(local))
        else:
            before = before.removesuffix(" ")
            start = free + len(before) - len(before.rsplit(None, 1)[-1] if before and not before[-1].isspace() else "")
        end = free + len(before)
        free = at + 1
        if start < end and (match := after.match(text, at)):
            free = match.end()
            yield start, free
        at = text.find("@", free)


def mentions(text: str) -> list[tuple[int, int, int, str, str, int]]:
    """(kind, start, end, shape, key, barred) of each match of a format, and with kind 4 of each other number or address.

    ``barred`` has a bit for each kind that the mention can't be: its digits fail
    the kind's test, or it overlaps a match of the format that did.
    """
    at, digit = "@" in text, re.search("[0-9]", text)
    found = [(0, a, b) for a, b in addresses(text, DOMAIN, LOCAL)] if at else []
    taken, failed = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, np.uint8)
    for kind, pattern in FORMATS.items() if digit else ():
        k = KINDS.index(kind)
        for m in pattern.finditer(text):
            if _passes(kind, m[0]):
                found.append((k, *m.span()))
            else:
                failed[m.start():m.end()] |= 1 << k
    for _, a, b in found:
        taken[a:b] = True
    others = [*(addresses(text, AFTER) if at else ()), *(m.span() for m in (NUMBER.finditer(text) if digit else ()))]
    found += [(len(KINDS), a, b) for a, b in others if not taken[a:b].any()]
    out = []
    for kind, a, b in sorted(found, key=lambda x: (x[1], x[0])):
        match = text[a:b]
        digits, barred = DIGITS.sub("", match), 0
        if kind == len(KINDS):
            barred = int(np.bitwise_or.reduce(failed[a:b])) | sum(1 << k for k, name in enumerate(KINDS) if not _passes(name, match))
        key = match.split("@")[0].strip().lower() if "@" in match else digits[-9:]
        out.append((kind, a, b, f"{'@' * ('@' in match)}{'.' * min(match.count('.'), 3)}{min(len(digits), 20)}", key, barred))
    return out


def settle(kinds: np.ndarray, ends: list[int], starts: list[int], keys: list[str], prior: np.ndarray) -> np.ndarray:
    """Most likely label of each mention after loopy message passing; ``prior`` has log potentials of the five labels."""
    same, beside, last, sure = set(), [], {}, {}
    for k, key in enumerate(keys):
        if kinds[k] < len(KINDS):
            sure.setdefault(key, k)
    for k, key in enumerate(keys):
        if key in last:
            same.add((last[key], k))
        # Each repeat is also linked to a match of a fixed format, so that many repeats don't outvote it.
        if kinds[k] == len(KINDS) and key in sure:
            same.add((min(sure[key], k), max(sure[key], k)))
        last[key] = k
        if k and starts[k] - ends[k - 1] <= NEAR:
            beside.append((k - 1, k, BESIDE))
    edges = [*((a, b, SAME) for a, b in sorted(same)), *beside]
    if not edges:
        return prior.argmax(axis=1)
    a, b, weight = (np.array(x) for x in zip(*edges, strict=True))
    source, target, weight = np.concatenate([a, b]), np.concatenate([b, a]), np.exp(np.concatenate([weight, weight]))[:, None]
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), prior.shape[1]))
    for _ in range(ROUNDS):
        belief = prior.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        messages = np.log(sent.sum(axis=1, keepdims=True) + (weight - 1) * sent)
        messages -= messages.max(axis=1, keepdims=True)
    belief = prior.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, and the spans ``known`` (fixed formats) and ``inferred`` (kind, start, end).

    Positions are code points, ends exclusive. A null or empty text has no span.
    A number that fails a format's own test, such as a card number with a wrong
    last digit, is not taken for that kind.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "shape": pa.string(), "key": pa.string(), "barred": pa.int32()}))
        names = ["kind", "start", "end", "shape", "key", "barred"]
        for batch in batches:
            rows = [[dict(zip(names, m, strict=True)) for m in mentions(t)] if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, item)], ["id", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = staged(docs.select(id_col, text_col).mapInArrow(
        scan, f"id {kind}, found array<struct<kind:int,start:int,end:int,shape:string,key:string,barred:int>>"), "mentions")
    # One row per shape and kind: a few hundred at most.
    shares: dict[str, np.ndarray] = {}
    for shape, label, n in rows.select(F.explode("found").alias("x")).groupBy("x.shape", "x.kind").agg(F.count(F.lit(1))).collect():
        shares.setdefault(shape, np.zeros(len(KINDS) + 1))[label] += n
    priors = {shape: np.log(x / x.sum() + SMOOTH) for shape, x in shares.items()}

    @F.pandas_udf("array<int>")
    def infer(found: pd.Series) -> pd.Series:
        out = []
        for nodes in found:
            kinds = np.array([x["kind"] for x in nodes], int)
            if (kinds < len(KINDS)).all():
                out.append(kinds)
                continue
            prior = np.stack([priors[x["shape"]] for x in nodes])
            sure = kinds < len(KINDS)
            prior[sure] = -30.0
            prior[sure, kinds[sure]] = 0.0
            barred = np.array([x["barred"] for x in nodes])
            for k in range(len(KINDS)):
                prior[barred >> k & 1 > 0, k] = NEVER
            out.append(settle(kinds, [x["end"] for x in nodes], [x["start"] for x in nodes], [x["key"] for x in nodes], prior))
        return pd.Series(out)

    names = F.array(*map(F.lit, KINDS))
    labelled = rows.withColumn("labels", F.when(F.exists("found", lambda x: x["kind"] == len(KINDS)), infer("found")).otherwise(F.col("found.kind")))

    def spans(known: bool):
        sure = len(KINDS)  # a match of a fixed format keeps its kind
        pairs = F.filter(F.arrays_zip("found", "labels"), lambda x: x["found"]["kind"] < sure if known else (
            x["found"]["kind"] == sure) & (x["labels"] < sure))
        return F.transform(pairs, lambda x: F.struct(F.get(names, x["found"]["kind"] if known else x["labels"]).alias("kind"), x["found"]["start"].alias("start"), x["found"]["end"].alias("end")))
    return labelled.select(F.col("id").alias(id_col), spans(True).alias("known"), spans(False).alias("inferred"))
