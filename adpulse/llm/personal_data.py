"""Personal data by fixed patterns and by bootstrapped contexts.

Emails, IP addresses, card and phone numbers that match fixed patterns are the
seeds, and so are secrets: long random strings that a text assigns to something. The words around seeds are lexical patterns; Spark scores patterns by the
identifiers found in them and identifiers by their patterns, in turns, and
patterns that hold with high confidence mark identifiers no fixed pattern knows.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import unused_name, write_table
from adpulse.llm.words import slices

#: Kinds with a fixed pattern, and all kinds.
FIXED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FIXED_KINDS, "secret")
ROUNDS = 3
#: A pattern is trusted after so many different identifiers of one kind, if nearly all in it are of that kind.
LEAST_SEEDS, LEAST_TRUST = 5, 0.9
#: An unseen identifier has digits, so many at least.
LEAST_DIGITS = 4
#: A random string changes so often between letters and digits; words and dates don't.
LEAST_CHANGES = 5
#: Longer identifiers are compared by a digest.
LONG_VALUE = 64

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits would also start at its beginning, so only run starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]+")
_ASSIGNED = re.compile(r"[=:][ \t]{0,3}[\"']?([A-Za-z0-9+/_-]{16,})")
_CHANGE = re.compile(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")
_WORD = re.compile(r"[^\s\"'=]+")
_GROUP = re.compile(r"[0-9().+/-]+")
_EDGE = " \t\r\n\"'()[]<>{},;:!?.="


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        begin = at - (len(local) - len(local.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append((begin, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all fixed matches, by kind, then place. Offsets count code points."""
    out = [("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        number = _digits(m[0])
        if 13 <= len(number) <= 19 and luhn(number):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns around a span: the two words before it, and the words on either side."""
    before = [w.strip(_EDGE).lower() for w in text[max(0, start - 80):start].replace("=", " ").split()[-2:]]
    after = [w.strip(_EDGE).lower() for w in text[end:end + 40].split()[:1]]
    if not before:
        return []
    return [f"{' '.join(before)} _", f"{before[-1]} _ {''.join(after)}"]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Random strings of 16 characters or more after an equals sign or a colon."""
    if "=" not in text and ":" not in text:
        return []
    return [("secret", *m.span(1)) for m in _ASSIGNED.finditer(text) if len(_CHANGE.findall(m[1])) >= LEAST_CHANGES]


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Words with digits that no seed touches; groups of digits with one blank between them are one word."""
    joined, group = [], False
    for m in _WORD.finditer(text):
        digits = _GROUP.fullmatch(m[0]) is not None
        if digits and group and m.start() == joined[-1][1] + 1 and text[m.start() - 1] == " ":
            joined[-1][1] = m.end()
        else:
            joined.append([m.start(), m.end()])
        group = digits
    out, spans, at = [], sorted((s, e) for _, s, e in taken), 0
    for start, end in joined:
        word = text[start:end]
        if not _DIGIT.search(word) or len(_digits(word)) < LEAST_DIGITS:
            continue
        start, end = end - len(word.lstrip(_EDGE)), start + len(word.rstrip(_EDGE))
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if at == len(spans) or spans[at][0] >= end:
            out.append((start, end))
    return out


def _value(text: str) -> str:
    return text if len(text) <= LONG_VALUE else hashlib.blake2b(text.encode(), digest_size=16).hexdigest()


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_HINTS = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"


def _scan(docs: DataFrame) -> DataFrame:
    """Fixed spans of each text, and every identifier in it with its patterns."""
    def run(batches):
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        hint = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
        for batch, texts in slices(batches):
            fixed, hints = [], []
            for text in texts.to_pylist():
                found = fixed_spans(text)
                fixed.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                found = found + secret_spans(text)
                rest = [(None, s, e) for s, e in _candidates(text, found)] if _DIGIT.search(text) else []
                hints.append([{"kind": k, "start": s, "end": e, "value": _value(text[s:e]), "patterns": _contexts(text, s, e)}
                              for k, s, e in found + rest])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(fixed, pa.list_(span)), pa.array(hints, pa.list_(hint))],
                ["doc_id", "text_key", "fixed", "hints"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id bigint, text_key bigint, fixed {_SPANS}, hints {_HINTS}")


def _trusted(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(value, kind) of unseen identifiers, from (value, kind or null, pattern) links, scored in turns."""
    links = write_table(spark, links.distinct(), "identifier-links")
    believed = links.where("kind is not null").select("value", "kind").distinct()
    unseen = links.where("kind is null").select("value", "pattern")
    held = links.groupBy("pattern").agg(F.countDistinct("value").alias("total"))
    for _ in range(ROUNDS):
        kinds = links.select("value", "pattern").join(believed, "value").groupBy("pattern", "kind").agg(
            F.countDistinct("value").alias("good"))
        trust = F.col("good") / F.col("total")
        patterns = (kinds.where(F.col("good") >= LEAST_SEEDS).join(held, "pattern").where(trust >= LEAST_TRUST)
                    .select("pattern", "kind", trust.alias("trust")))
        # An identifier is believed as far as not all of its patterns can be wrong.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(0.01)))))
        scored = unseen.join(patterns, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("belief"))
        best = scored.groupBy("value").agg(F.max_by("kind", F.struct("belief", "kind")).alias("kind"),
                                           F.max("belief").alias("belief"))
        found = best.where(F.col("belief") >= LEAST_TRUST).select("value", "kind")
        found = write_table(spark, found, "identifiers")
        believed = links.where("kind is not null").select("value", "kind").distinct().unionByName(found)
    return found


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, fixed, found) of each document: spans of the fixed patterns, and secrets and those added by context.

    Spans are (kind, start, end) in code points. ``text_key`` is xxhash64 of
    the text, which tells rows with the same doc_id apart. A null or empty text
    has no spans.
    """
    scanned = write_table(spark, _scan(docs), "identifier-scan")
    hints = scanned.select("doc_id", "text_key", F.inline("hints"))
    found = _trusted(spark, hints.select("value", "kind", F.explode("patterns").alias("pattern")))
    added = (hints.where("kind is null").drop("kind", "patterns").join(found, "value")
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))
             .withColumnsRenamed({"doc_id": "d", "text_key": "k"}))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))
    secrets = F.transform(F.filter("hints", lambda h: h["kind"] == "secret"), lambda h: F.struct(
        h["kind"].alias("kind"), h["start"].alias("start"), h["end"].alias("end")))
    return scanned.select("doc_id", "text_key", "fixed", secrets.alias("secrets")).join(added, same, "left").select(
        "doc_id", "text_key", "fixed", F.concat("secrets", F.coalesce("found", F.array().cast(_SPANS))).alias("found"))


def mask_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets, and n_chars, if there, brought up to date.

    Where spans overlap, the one that starts first, or else is longest, is replaced.
    """
    doc, key, spans = (unused_name(docs, name) for name in ("doc", "key", "spans"))
    found = find_personal_data(spark, docs).where(F.size("found") > 0).select(
        F.col("doc_id").alias(doc), F.col("text_key").alias(key), F.col("found").alias(spans)).dropDuplicates([doc, key])
    found = write_table(spark, found, "identifier-spans")  # its size is known to the join then; it is mostly small

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), found.to_pylist()):
            spans = fixed_spans(text or "") + [(s["kind"], s["start"], s["end"]) for s in own or []]
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"<{kind.upper()}>"]
                    at = end
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(key))
    masked = docs.join(found, same, "left").withColumn("text", mask("text", spans))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)
