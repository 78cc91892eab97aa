"""Personal data replaced by surrogates of the same kind and format."""

from __future__ import annotations

import re
from functools import cache, lru_cache
from hashlib import blake2b
from typing import NamedTuple
from unicodedata import category

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.stats import broadcast_if_small
from tillwise.llm.words import cut_lineage, text_udf

#: Letters and digits that stand in for each other, so that surrogates keep script, case, vowels and digits.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
ALPHABET_OF = {letter: letters for letters in ALPHABETS for letter in letters}
HEX = {letter: i for i, letter in enumerate("0123456789abcdef")}

#: Forms of address and the gender they tell; given names by gender and script.
TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Господин": "m", "Κύριος": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Señora": "f", "Госпожа": "f", "Κυρία": "f"}
GIVEN = {
    ("m", "Latin"): "James John Robert Michael David Thomas Peter Daniel Paul Martin Carlos Pierre Hans Luis".split(),
    ("f", "Latin"): "Mary Anna Linda Sarah Laura Julia Emma Maria Claire Sophie Carmen Ingrid Helen Lucia".split(),
    ("m", "Cyrillic"): "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил".split(),
    ("f", "Cyrillic"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("m", "Greek"): "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης Πέτρος".split(),
    ("f", "Greek"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Ειρήνη".split(),
}
LIST_OF = {name: group for group, names in GIVEN.items() for name in names}
NAME = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"

#: Country codes: no code begins another one.
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
GAP = r"(?: ?[/-] ?|[ .\u00a0\u202f])?"
PHONES = [
    rf"(?:\+|00)1{GAP}(?:\(\d{{3}}\)|\d{{3}})(?:{GAP}\d){{7}}",  # North America
    rf"(?:\+|00(?=[1-9]))\d(?:{GAP}\d){{0,2}}{GAP}\(\d{{1,5}}\)(?:{GAP}\d){{5,11}}",  # all countries, with brackets
    rf"(?:\+|00(?=[1-9]))\d(?:{GAP}\d){{7,14}}",  # all countries: 8 to 15 digits in any grouping
    r"(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{4}",  # (017) 555-7713
    r"0[1-9]([ .-])\d\d(?:\1\d\d){3}",  # French: 01 23 45 67 89
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))\d(?:[ -]?\d){5,7}",  # German and British: 030 12345678, 0171/1234567
    r"0[1-9]\d{8,10}",  # the same and French ones in one piece
    r"[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3}|(?: \d\d){3})|[89]\d \d{3} \d\d \d\d",  # Spanish: 612 345 678, 912 34 56 78, 91 234 56 78
]
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[\w-]+(?:\.[\w-]+)+"),
    "secret": re.compile(r"(?i)(?<![0-9a-z])[0-9a-f]{32,}(?![0-9a-z])"),
    "ip": re.compile(rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"),
    "card": re.compile(r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d-])"),
    "phone": re.compile(rf"(?<![\w+])(?<!\d[.,-])(?:{'|'.join(PHONES)})(?!\d)"),
    "person": re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\b\.? {NAME}(?: {NAME})?|(?:{'|'.join(LIST_OF)}) {NAME})"),
}


class Entity(NamedTuple):
    start: int
    end: int
    kind: str
    value: str  # as written


def sums_to_ten(digits: str) -> bool:
    """The check sum of payment cards."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def find_entities(text: str) -> list[Entity]:
    """Personal data in a text, in order and without overlap; the earlier kind in PATTERNS wins."""
    numeric, found = any(map(text.__contains__, "0123456789")), []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind in ("secret", "ip", "card", "phone") and not numeric:
            continue
        for match in pattern.finditer(text):
            if kind != "card" or sums_to_ten(re.sub(r"\D", "", match[0])):
                found.append(Entity(match.start(), match.end(), kind, match[0]))
    names = {word for e in found if e.kind == "person" for word in e.value.split()[1:] if word not in LIST_OF}
    if names:  # the same person later in the text, by the last name alone
        found += [Entity(m.start(), m.end(), "person", m[0]) for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(names)))})\b", text)]
    kept, order = [], list(PATTERNS)
    taken = bytearray(len(text) + 1) if found else b""
    for e in sorted(found, key=lambda e: (order.index(e.kind), e.start, -e.end)):
        if not any(taken[e.start:e.end]):
            taken[e.start:e.end] = b"\1" * (e.end - e.start)
            kept.append(e)
    return sorted(kept)


def permuted(symbols: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed one-to-one mapping of symbol sequences whose positions have the given numbers of symbols.

    In each round either half is shifted by a keyed digest of the other one.
    """
    out, half = list(symbols), len(symbols) // 2
    for turn in range(8):
        moved, other = (range(half), out[half:]) if turn % 2 else (range(half, len(out)), out[:half])
        stream = b""
        for block in range(len(moved) // 16 + 1):
            stream += blake2b(repr((turn, block, sizes, other)).encode(), key=key, digest_size=64).digest()
        for n, i in enumerate(moved):
            out[i] = (out[i] + int.from_bytes(stream[4 * n:4 * n + 4], "big")) % sizes[i]
    return out


@cache
def alphabet(letter: str) -> str:
    """The letters that stand in for a small one; outside ALPHABETS, those of its kind in its part of Unicode. None for other characters."""
    if letter in ALPHABET_OF or not letter.isalnum():
        return ALPHABET_OF.get(letter, "")
    first = ord(letter) & ~127
    alike = [c for c in map(chr, range(first, first + 128)) if category(c) == category(letter) and c not in ALPHABET_OF and c.upper().lower() == c]
    return "".join(alike) if letter in alike else ""


def lowered(text: str) -> str:
    """Small letters, each in the place of its capital."""
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def reshaped(text: str, key: bytes) -> str:
    """Letters and digits exchanged within their alphabets; case and all other characters stay."""
    spots = [(i, alphabet(c), c) for i, c in enumerate(lowered(text)) if alphabet(c)]
    out = list(text)
    for (i, letters, _), new in zip(spots, permuted([a.index(c) for _, a, c in spots], [len(a) for _, a, _ in spots], key)):
        out[i] = letters[new].upper() if text[i].isupper() else letters[new]
    return "".join(out)


def with_digits(text: str, digits: list[int]) -> str:
    new = iter(digits)
    return re.sub(r"\d", lambda _: str(next(new)), text)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes, turn: int = 0) -> str:
    """The replacement of a value: equal values have equal ones, whatever the case of addresses or the spacing of numbers.

    Given names become others of their gender and script, other names are
    respelled. Every ``turn`` gives another replacement; those of names and
    e-mail addresses get longer, so there are always free ones.
    """
    if turn:
        key = blake2b(str(turn).encode(), key=key, digest_size=32).digest()
    if kind == "email":
        user, _, host = value.partition("@")
        host, _, top = host.rpartition(".")
        return reshaped(f"{user}{'na' * turn}@{host}", key) + "." + top
    if kind == "name":
        if turn or value not in LIST_OF:
            return reshaped(value + "na" * turn, key)
        names = GIVEN[LIST_OF[value]]
        return names[(names.index(value) + 1 + permuted([0], [len(names) - 1], key)[0]) % len(names)]
    if kind == "secret":
        new = permuted([HEX[c] for c in value.lower()], [16] * len(value), key)
        text = "".join("0123456789abcdef"[i] for i in new)
        return text.upper() if value.isupper() else text
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in value.split(".")], [256] * 4, key)))
    digits = [int(c) for c in value if c.isdecimal()]
    if kind == "card":  # the issuer's digit stays, and the last one completes the check sum
        body = digits[:1] + permuted(digits[1:-1], [10] * (len(digits) - 2), key)
        last = next(d for d in range(10) if sums_to_ten("".join(map(str, body)) + str(d)))
        return with_digits(value, [*body, last])
    kept = len(re.match(rf"(?:\+|00)(?:{COUNTRY})|0?", re.sub(r"[^\d+]", "", value))[0].replace("+", ""))  # country code or leading zero
    return with_digits(value, digits[:kept] + permuted(digits[kept:], [10] * (len(digits) - kept), key))


def identity(kind: str, value: str) -> str:
    """What makes two written values the same: letters without case, numbers without spacing or leading zeros of bytes."""
    if kind == "ip":
        return ".".join(str(int(x)) for x in value.split("."))
    if kind == "phone":
        return re.sub(r"^00", "+", re.sub(r"[^\d+]", "", value))
    return re.sub(r"\D", "", value) if kind == "card" else lowered(value) if kind in ("email", "secret") else value


def parts(entity: Entity) -> list[tuple[str, str]]:
    """Kind and text of what is replaced on its own: the words of a person's name, or the whole value. Titles stay."""
    if entity.kind != "person":
        return [(entity.kind, entity.value)]
    return [("title" if i == 0 and word.rstrip(".") in TITLES else "name", word) for i, word in enumerate(entity.value.split(" "))]


def values_in(text: str) -> list[str]:
    """Kind and identity of all that is replaced in a text."""
    return sorted({f"{kind} {identity(kind, part)}" for e in find_entities(text) for kind, part in parts(e) if kind != "title"})


def settled_turns(docs: DataFrame, key: bytes) -> DataFrame:
    """The values whose first surrogate is their own text or another value's, by hash of the texts that hold them.

    One row per hash: text_hash and turns, a list of "turn kind value". All
    values claim a surrogate; where several claim the same one the first keeps
    it, and the others claim again with the next turn until none is left.
    """
    found = text_udf(lambda texts: pd.Series([values_in(t or "") for t in texts], dtype=object), "array<string>").asNondeterministic()
    held = cut_lineage(docs.select(F.xxhash64("text").alias("text_hash"), found("text").alias("values"))
                       .select("text_hash", F.explode("values").alias("value")))

    def claim(values: pd.Series, turns: pd.Series) -> pd.Series:
        split = [(*v.split(" ", 1), int(t)) for v, t in zip(values, turns)]
        return pd.Series([f"{kind} {identity(kind, surrogate(kind, value, key, turn))}" for kind, value, turn in split], dtype=object)

    claimed = lambda values: cut_lineage(values.withColumn("new", text_udf(claim, "string")("value", "turn")))
    claims, turn = claimed(held.select("value").distinct().withColumn("turn", F.lit(0))), 0
    order = F.struct((F.col("value") == F.col("new")).alias("same"), "turn", "value")
    while True:
        rivals = claims.groupBy("new").agg(F.sort_array(F.collect_list(order)).alias("rivals"))
        lost = F.filter("rivals", lambda r, i: (r["turn"] == turn) & ((i > 0) | r["same"]))
        again = claimed(rivals.select(F.explode(lost).alias("r")).select("r.value", (F.col("r.turn") + 1).alias("turn")))
        if again.isEmpty():
            break
        claims, turn = claims.unionByName(again), turn + 1
    last = claims.where("turn > 0").groupBy("value").agg(F.max("turn").alias("turn"))
    return cut_lineage(held.join(broadcast_if_small(last), "value").groupBy("text_hash")
                       .agg(F.collect_set(F.concat_ws(" ", "turn", "value")).alias("turns")))


def surrogate_column(text: Column | str, turns: Column | str, key: bytes) -> Column:
    """Per text: the text with surrogates, and the number of values replaced. ``turns`` are those of settled_turns."""

    def replace(text: str | None, turns: list[str] | None) -> tuple[str | None, int]:
        entities, pieces, at = find_entities(text) if text else [], [], 0
        turn_of = {value: int(turn) for turn, value in (t.split(" ", 1) for t in (turns if turns is not None else []))}
        for e in entities:
            new = [part if kind == "title" else surrogate(kind, part, key, turn_of.get(f"{kind} {identity(kind, part)}", 0)) for kind, part in parts(e)]
            pieces += [text[at:e.start], " ".join(new)]
            at = e.end
        return ("".join([*pieces, text[at:]]) if entities else text), len(entities)

    return text_udf(lambda texts, turns: pd.DataFrame([replace(*x) for x in zip(texts, turns)], columns=["text", "replaced"]),
                    "text string, replaced long")(text, turns)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text`` and their number in ``replaced``.

    E-mail and IP addresses, phone and payment card numbers, hexadecimal
    secrets and names with a title or a common given name are found. Phone
    numbers are international ones in any grouping and the national layouts of
    North America, Britain, France, Germany and Spain; nine digits in one piece
    could be any number and stay. A value
    has the same surrogate wherever it occurs; different values have different
    ones over all documents. ``key`` decides on all of them and must be kept
    secret.

    Texts without such data, null and empty ones stay as they are. Where there
    is ``n_chars``, it follows the text. A column named replaced is replaced.
    """
    derived = blake2b(f"0 {key}".encode(), digest_size=32).digest()
    settled = settled_turns(docs, derived)
    new = docs.join(broadcast_if_small(settled), F.xxhash64(docs["text"]) == settled["text_hash"], "left")
    new = new.withColumn("replaced", surrogate_column(docs["text"], settled["turns"], derived)).drop(settled["text_hash"], settled["turns"])
    new = new.withColumn("text", F.col("replaced.text")).withColumn("replaced", F.col("replaced.replaced"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(F.col("replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return new
