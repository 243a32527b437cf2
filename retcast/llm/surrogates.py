"""Personal data replaced by keyed surrogates of the same type and format.

E-mail and network addresses, phone, account and social-security numbers, and
names after a form of address are found and replaced.  A surrogate depends on a
secret key and the original alone, so one person or number has the same
surrogate in every document.  All distinct originals of the corpus are checked
together: if two would share a surrogate, or a surrogate is somebody's real
data, a further attempt is derived for the later one.
"""

from __future__ import annotations

import hashlib
import json
import re
import string
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retcast.llm.inputs import broadcast_if_small, stage

NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][\wÀ-ÿА-яё]*(?:[-'’][A-ZÀ-ÞА-Я]\w+)?"
# An e-mail address is looked for around its @, so long runs of letters without one cost nothing.
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
MAIL_NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
PATTERNS = {
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
# Forms of address and the gender they tell.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "", "Prof": "", "Herr": "m", "Frau": "f", "Monsieur": "m",
          "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f"}
FOUND = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
TITLED = re.compile(rf"\b({'|'.join(TITLES)})\b\.?[ \t]+({NAME}(?:[ \t]+{NAME})?)")
# Consonants, vowels and name endings by gender, for Latin and Cyrillic names.
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou", {"m": "n", "f": "a", "": "l"}),
             "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"m": "н", "f": "на", "": "к"})}

# Country codes, kept if at least MIN_REPLACED digits follow: fewer would not give enough surrogates.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
MIN_REPLACED = 6
MIN_PHONE_DIGITS = 7
# After this many attempts a number gets one more digit, so numbers never run out.
ATTEMPTS_PER_LENGTH = 8

Entity = tuple[int, int, str, str]


def _mail_addresses(text: str) -> Iterator[Entity]:
    end = 0
    for m in MAIL_DOMAIN.finditer(text):
        begin = m.start()
        while begin > end and text[begin - 1] in MAIL_NAME:
            begin -= 1
        while text[begin] in "._%+-":
            begin += 1
        if begin < m.start():
            end = m.end()
            yield begin, end, "email", text[begin:end].lower()


def entities(text: str) -> list[Entity]:
    """``(begin, end, kind, original)`` of all entities, in order and without overlap.

    Names are single words of kind ``name:gender``; once a form of address has
    introduced a name, its other mentions in the text belong to it too.
    """
    found = list(_mail_addresses(text))
    if re.search(r"\d", text):
        for m in FOUND.finditer(text):
            value = m.group() if m.lastgroup == "address" else re.sub(r"(?!^\+)\D", "", m.group())
            if m.lastgroup != "phone" or len(value.removeprefix("+")) >= MIN_PHONE_DIGITS:
                found.append((m.start(), m.end(), m.lastgroup, value))
    genders: dict[str, str] = {}
    for m in TITLED.finditer(text):
        for name in m.group(2).split():
            genders[name] = genders.get(name) or TITLES[m.group(1)]
    if genders:
        words = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(genders, key=len, reverse=True))) + r")\b")
        found += [(m.start(), m.end(), f"name:{genders[m.group()]}", m.group().lower()) for m in words.finditer(text)]
    chosen: list[Entity] = []
    for entity in sorted(found, key=lambda e: (e[0], e[2] != "email", e)):
        if not chosen or entity[0] >= chosen[-1][1]:
            chosen.append(entity)
    return chosen


def _numbers(key: bytes, kind: str, original: str, attempt: int) -> Iterator[int]:
    """Endless stream of numbers from 0 to 255 that key and original determine."""
    block = 0
    while True:
        yield from hashlib.blake2b(f"{kind}|{original}|{attempt}|{block}".encode(), key=key).digest()
        block += 1


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, original: str, attempt: int = 0) -> str:
    """Replacement for a canonical original: lower-case letters or plain digits.

    International phone numbers begin with a plus sign and keep their country
    code.  Further attempts give names one more syllable, and numbers one more
    digit from time to time, so attempts never run out.  Account numbers keep the validity of their check digit.
    """
    numbers = _numbers(key, kind.split(":")[0], original, attempt)
    if kind.startswith("name"):
        script = "cyrillic" if re.search("[а-яё]", original) else "latin"
        consonants, vowels, endings = SYLLABLES[script]
        body = "".join(consonants[next(numbers) % len(consonants)] + vowels[next(numbers) % 5] for _ in range(3 + attempt))
        return body + endings[kind.partition(":")[2]]
    if kind == "email":
        name = "".join("bdfgklmnprstvz"[next(numbers) % 14] + "aeiou"[next(numbers) % 5] for _ in range(4))
        return f"{name}{''.join(str(next(numbers) % 10) for _ in range(6))}@example.org"
    if kind == "address":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    country = COUNTRY.match(original)
    kept = "+" if original.startswith("+") else ""
    if country and len(original) - country.end() >= MIN_REPLACED:
        kept = country.group()
    length = len(original) - len(kept) + attempt // ATTEMPTS_PER_LENGTH
    digits = kept + "".join(str(next(numbers) % 10) for _ in range(length))
    if kind == "account" and _luhn(original) == 0:
        digits = next(d for d in (digits[:-1] + str(c) for c in range(10)) if _luhn(d) == 0)
    return digits


def in_format(value: str, kind: str, shown: str) -> str:
    """The surrogate written like the original: separators and capitals; further digits at the end."""
    if kind in ("email", "address"):
        return value.upper() if shown.isupper() else value
    if kind.startswith("name"):
        return value.upper() if shown.isupper() and len(shown) > 1 else value.capitalize()
    digits = iter(value.removeprefix("+"))
    return "".join(next(digits) if c.isdigit() else c for c in shown) + "".join(digits)


def _attempts(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, original, attempt)`` of the originals that need more than the first attempt."""
    @F.pandas_udf("array<string>")
    def propose(kind: pd.Series, original: pd.Series, attempt: pd.Series) -> pd.Series:
        # A name has one form per gender; other kinds have a single form.
        return pd.Series([[surrogate(key, k + g, o, a) for g in ((":", ":m", ":f") if k == "name" else ("",))]
                          for k, o, a in zip(kind, original, attempt)], dtype=object)

    forms = propose("kind", "original", "attempt")
    current = stage(found.select(F.substring_index("kind", ":", 1).alias("kind"), "original").distinct()
                    .withColumn("attempt", F.lit(0)).withColumn("forms", forms), "surrogates")
    while True:
        first = F.col("forms")[0].alias("new")
        shared = current.groupBy("kind", first).agg(F.count("*").alias("n"), F.min("original").alias("owner")).where("n > 1")
        later = (current.select("kind", "original", first).join(shared, ["kind", "new"])
                 .where(F.col("original") != F.col("owner")).select("kind", "original"))
        real = current.select("kind", F.col("original").alias("new"))
        taken = (current.select("kind", "original", F.explode("forms").alias("new"))
                 .join(real, ["kind", "new"], "left_semi").select("kind", "original"))
        clashes = stage(later.unionByName(taken).distinct().withColumn("clash", F.lit(1)), "surrogate_clashes")
        if clashes.isEmpty():
            return current.where("attempt > 0").select("kind", "original", "attempt")
        current = stage(
            current.drop("forms").join(clashes, ["kind", "original"], "left")
            .select("kind", "original", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))
            .withColumn("forms", forms), "surrogates")


def _genders(found: DataFrame) -> DataFrame:
    """``(kind, original, gender)`` of names that documents introduce differently: the most frequent gender told."""
    told = F.substring_index("kind", ":", -1)
    counts = found.where(F.startswith("kind", F.lit("name"))).groupBy("original").agg(
        F.count_if(told == "m").alias("m"), F.count_if(told == "f").alias("f"), F.count_if(told == "").alias("none"))
    mixed = counts.where(F.greatest("m", "f", "none") < F.col("m") + F.col("f") + F.col("none"))
    return mixed.select(F.lit("name").alias("kind"), "original", F.when(F.col("m") > F.col("f"), "m").otherwise("f").alias("gender"))


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text, replaced)``: rewritten texts and the spans that were replaced.

    ``replaced`` is an array of ``(begin, end, kind)`` in the new text.  A null
    text stays null and has no spans; repeated rows are rewritten alike; an
    empty table gives no rows.  A name has one surrogate in all documents, also
    where only some tell its gender ("Mr Smith", "Dr Smith").
    """
    hashing_key = hashlib.blake2b(secret.encode(), digest_size=32).digest()

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(k, kind, original) for k, t in zip(batch.column(0).to_pylist(), batch.column(1)) if t.is_valid
                    for _, _, kind, original in entities(t.as_py())}
            ids, kinds, originals = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(kinds, pa.string()),
                                              pa.array(originals, pa.string())], [key, "kind", "original"])

    docs = docs.select(key, text)
    strings = [T.StructField(c, T.StringType()) for c in ("kind", "original")]
    found = stage(docs.mapInArrow(detect, T.StructType([docs.schema[key], *strings])), "personal_data")
    choices = stage(_attempts(found, hashing_key).join(_genders(found), ["kind", "original"], "full"), "surrogate_choices")
    # Documents with an original that needs a further attempt or another gender than they tell.
    special = stage(
        found.withColumn("kind", F.substring_index("kind", ":", 1)).join(broadcast_if_small(choices), ["kind", "original"])
        .groupBy(key).agg(F.to_json(F.map_from_entries(F.collect_set(F.struct(
            F.concat_ws("|", "kind", "original"), F.struct("attempt", "gender"))))).alias("choices")), "surrogate_documents")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for value, choices_json in zip(batch.column(1), batch.column(2).to_pylist()):
                old, known = value.as_py(), json.loads(choices_json or "{}")
                parts, at, length, replaced = [], 0, 0, []
                for begin, end, kind, original in entities(old or ""):
                    choice = known.get(f"{kind.split(':')[0]}|{original}", {})
                    if "gender" in choice:
                        kind = f"name:{choice['gender']}"
                    new = in_format(surrogate(hashing_key, kind, original, choice.get("attempt", 0)), kind, old[begin:end])
                    parts += [old[at:begin], new]
                    length += begin - at
                    replaced.append({"begin": length, "end": length + len(new), "kind": kind.split(":")[0]})
                    length, at = length + len(new), end
                texts.append(None if old is None else "".join(parts) + old[at:])
                spans.append(replaced)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))],
                [key, text, "replaced"])

    span = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType()),
                         T.StructField("kind", T.StringType())])
    if special.isEmpty():
        rows = docs.withColumn("choices", F.lit(None).cast("string"))
    else:
        rows = docs.join(broadcast_if_small(special), key, "left")
    return rows.mapInArrow(rewrite, T.StructType([docs.schema[key], docs.schema[text],
                                                  T.StructField("replaced", T.ArrayType(span))]))
