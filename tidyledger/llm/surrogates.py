"""Replacing personal data by surrogates of the same type and format.

A surrogate is a keyed permutation of the original among all strings of its
format: digits stay digits, letters keep case and script, and punctuation stays
in place. The same original always gets the same surrogate, in every document
(coreference), and different ones never share one (distinctness), without a
table of replacements that would grow with the corpus.

Names are found after a title or from a listed first name on, and then wherever
the same text has them again.
A first name that is not listed below takes its gender from the title: a listed
name is put before its surrogate, which itself is the same after any title.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent first names; a name is replaced by one of its own list, so gender stays.
WOMEN = "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Marie Laura Julia Sofia Emma".split()
MEN = "James Robert John Michael David William Richard Joseph Thomas Charles Paul Peter Daniel Martin Carlos Hans".split()

TITLES = r"(?:Mrs?|Ms|Dr|Prof)\.|Miss|Herrn?|Frau|Monsieur|Madame|Señora?"
FEMALE, MALE = re.compile(r"Mrs|Ms|Miss|Frau|Madame|Señora"), re.compile(r"Mr\.|Herr|Monsieur|Señor\b")
PARTICLES = "von van vom zu zum zur der den de del della di da du la las los le y e".split()
# Words that end a name although they may be capitalised, as in headlines.
OTHERS = """The A An And Or Of In On At To For From With By As Is Was Are Were Has Had Said Says Who How Why When Where What
    He She It We They You This That His Her My Our Not No But If Der Die Das Und Oder Ist War Hat Hatte Ein Eine Im Am Mit Auf
    Für Er Sie Es Wir Ich Aber Wenn Wie Les Un Une Et Ou Est Il Elle Dans Pour Avec El En Con Para Se Ha""".split()
# A name may hold hyphens and apostrophes; a possessive 's is not part of it.
NAME = r"[^\W\d_]\w*(?:(?:-|['’](?!s\b))\w+)*"
WORD = re.compile(rf"(?<!\w){NAME}")
# Between groups of digits; a network address after a blank is no such group.
GAP = r"(?:[./-]|[ \u00a0\u202f](?!(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)))"
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
PHONE = rf"""
    \+1{GAP}?(?:\(\d{{3}}\)|\d{{3}}){GAP}?\d{{3}}{GAP}?\d{{4}}
    |\+\d{{1,3}}(?:{GAP}?\(\d{{1,5}}\))?(?:{GAP}?\d){{5,12}}
    |(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}
    |(?!\d\d[./-]\d\d[./-]\d{{4}}\b)(?:\(0\d{{1,4}}\)|0\d{{1,4}})(?:{GAP}?\d){{5,9}}
    |[6-9]\d{{1,2}}(?:[ .-]\d{{2,3}}){{3}}
    |[2-9]\d{{2}}[ .-]?\d{{7}}|[6-9]\d{{8}}"""
HEX = "[0-9A-Fa-f]{1,4}"
BLOCK = 64  # characters replaced together
FOUND = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*["']?(?P<secret>[^\s"']{6,})
    |\b(?P<key>AKIA[0-9A-Z]{16}|ghp_\w{36})\b
    |(?<![\w.])(?P<address>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\w)
    |(?<![\w.:])(?P<address6>(?=[A-Fa-f:]*\d)(?:"""
    + rf"(?:{HEX}:){{7}}{HEX}|(?:{HEX}(?::{HEX})*)?::{HEX}(?::{HEX})*"
    + r"""))(?![\w:]|\.\w)
    |(?<!\w)(?P<account>[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)(?!\w)
    |(?<![\w.-])(?P<number>\d{3}-\d\d-\d{4})(?![\w-])
    |(?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)
    |(?<![\w.])(?P<phone>"""
    + PHONE
    + rf""")(?!\w)
    |\b(?P<title>(?:(?:{TITLES})\ )+|(?=(?:{'|'.join(WOMEN + MEN)})\ (?!(?:{'|'.join(OTHERS)})\b)[^\W\d_a-zß-ÿ]))(?P<name>(?:(?:{'|'.join(PARTICLES)})\ )*{NAME}
        (?:\ (?:(?:{'|'.join(PARTICLES)})\ )*(?!(?:{'|'.join(OTHERS)})\b)(?:[^\W\d_a-zß-ÿ]\.(?=\ )|(?![a-zß-ÿ]){NAME}))*)""",
    re.VERBOSE,
)
HINT = rf"[0-9@]|=|:|{TITLES}|\b(?:{'|'.join(WOMEN + MEN)})\b"  # a text without any of these has nothing to replace


def permute(value: int, size: int, key: bytes, about: str) -> int:
    """Map ``value`` below ``size`` to another, one to one for each ``key`` and ``about``.

    A Feistel network on the bits of ``size``; results that are not below it go
    through the network again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        left, right = value >> half, value & ((1 << half) - 1)
        for turn in range(6):
            text = f"{turn}|{right}|{about}".encode()
            mixed = int.from_bytes(hashlib.blake2b(text, key=key, digest_size=64).digest())
            left, right = right, left ^ (mixed & ((1 << half) - 1))
        value = left << half | right
        if value < size:
            return value


@lru_cache(maxsize=4096)
def alphabet(letter: str) -> str:
    """The characters that may stand for ``letter``: same script and kind, none for punctuation."""
    kind = unicodedata.category(letter)
    first = ord(letter) & ~63
    return "".join(c for c in map(chr, range(first, first + 64)) if unicodedata.category(c) == kind) if kind[0] in "LN" else letter


def reshape(text: str, key: bytes, kind: str) -> str:
    """Replace every letter and digit so that the format stays; differences in case don't matter.

    A long text is replaced block by block, each in a way that depends on all
    blocks before it. That stays one to one, and takes time in proportion to the length.
    """
    out, before = [], ""
    for start in range(0, len(text), BLOCK):
        block = text[start : start + BLOCK]
        out.append(_reshape_block(block, key, kind + before))
        before = "|" + hashlib.blake2b(f"{before}{block.lower()}".encode(), key=key).hexdigest()
    return "".join(out)


def _reshape_block(text: str, key: bytes, kind: str) -> str:
    small = [c.lower() if len(c.lower()) == 1 else c for c in text]
    choices = [alphabet(c) for c in small]
    value = 0
    for c, some in zip(small, choices):
        value = value * len(some) + some.index(c)
    shape = "".join(some[0] for some in choices)
    value = permute(value, prod(map(len, choices)), key, f"{kind}|{shape}")
    out = []
    for c, some in zip(reversed(text), reversed(choices)):
        value, place = divmod(value, len(some))
        new = some[place]
        out.append(new.upper() if c.isupper() and len(new.upper()) == 1 else new)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit of a card number, from those before it (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def account_check(country: str, rest: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{rest}{country}00')) % 97:02}"


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement for one piece of personal data other than a name."""
    if kind == "email":
        name, _, ending = text.rpartition(".")
        return f"{reshape(name, key, kind)}.{ending}"
    if kind == "key":
        return text[:4] + reshape(text[4:], key, kind)
    if kind == "address" and all(int(part) < 256 for part in text.split(".")):
        number = permute(int.from_bytes(map(int, text.split("."))), 1 << 32, key, kind)
        return ".".join(map(str, number.to_bytes(4)))
    if kind == "address6":
        return str(ipaddress.IPv6Address(permute(int(ipaddress.IPv6Address(text)), 1 << 128, key, kind)))
    if kind == "account":
        plain = text.replace(" ", "")
        country, rest = plain[:2], plain[4:]
        valid = account_check(country, rest) == plain[2:4]
        if valid:
            rest = reshape(rest, key, kind)
            new = iter(country + account_check(country, rest) + rest)
            return re.sub(r"\S", lambda _: next(new), text)
        return text[:2] + reshape(text[2:], key, "invalid account")
    if kind == "card":
        digits = re.sub(r"\D", "", text)
        if check_digit(digits[:-1]) == digits[-1]:
            new = digits[0] + reshape(digits[1:-1], key, kind)
            new = iter(new + check_digit(new))
            return re.sub(r"\d", lambda _: next(new), text)
    if kind == "phone":
        # The country or the first digit stays, as it tells the number's type.
        start = COUNTRY.match(text) or re.match(r"\(?\d", text)
        kept = start[0] if start else ""
        return kept + reshape(text[len(kept) :], key, kind)
    return reshape(text, key, kind)


def name_surrogate(word: str, key: bytes, gender: list[str] | None = None) -> str:
    """The replacement for one word of a name; ``gender`` is the list to show for a first name that is in none."""
    plain = word.capitalize()
    for names in (WOMEN, MEN):
        if plain in names:
            circle = sorted(names, key=lambda name: hashlib.blake2b(name.encode(), key=key).digest())
            new = circle[circle.index(plain) - 1]
            return new.upper() if word.isupper() else new
    new = reshape(word, key, "name")
    while new.capitalize() in WOMEN + MEN:  # those stand for one another only
        new = reshape(new, key, "name")
    if not gender:
        return new
    first = gender[int.from_bytes(hashlib.blake2b(plain.encode(), key=key).digest()) % len(gender)]
    return f"{first.upper() if word.isupper() else first}-{new}"


def first_names(match: re.Match) -> dict[str, list[str] | None]:
    """The words of a name after a title, in lower case, with the gender that the title gives to first names."""
    title = match["title"]
    gender = WOMEN if FEMALE.search(title) else MEN if MALE.search(title) else None
    words = match["name"].split(" ")
    last = next((i for i, word in enumerate(words) if word in PARTICLES), len(words) - 1)
    return {word.lower(): gender if i < last and word[-1] != "." else None for i, word in enumerate(words) if word not in PARTICLES}


def replace_all(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and each replacement as (kind, original, surrogate)."""
    matches = list(FOUND.finditer(text))
    known: dict[str, list[str] | None] = {}
    for match in matches:
        if match.lastgroup == "name":
            for word, gender in first_names(match).items():
                known[word] = known.get(word) or gender
    # Only capitalised words are taken for names again.
    again = {word for word in known if len(word) > 1 and word[-1] != "." and word.capitalize() not in OTHERS}
    out, done, end = [], [], 0

    def mentions(part: str) -> str:
        def change(found: re.Match) -> str:
            word, ending = found[0], ""
            if word.lower() not in again and word[-1] in "sS":
                word, ending = word[:-1], word[-1]  # a genitive or plural
            if word.lower() not in again or word[0].islower():
                return found[0]
            new = name_surrogate(word, key, known[word.lower()])
            done.append(("name", word, new))
            return new + ending

        return WORD.sub(change, part) if again else part

    for match in matches:
        kind = match.lastgroup
        out.append(mentions(text[end : match.start(kind)]))
        if kind == "name":
            genders = known | {word: gender for word, gender in first_names(match).items() if gender}
            words = match[kind].split(" ")
            new = " ".join(w if w in PARTICLES else name_surrogate(w, key, genders[w.lower()]) for w in words)
        else:
            new = surrogate(kind, match[kind], key)
        out.append(new)
        end = match.end(kind)
        done.append((kind, match[kind], new))
    out.append(mentions(text[end:]))
    return "".join(out), done


def replace_personal_data(docs: DataFrame, key: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, phone, card, account and social security numbers, secrets and names.

    Names are those that a title or one of the listed first names introduces.

    ``key`` (up to 64 bytes) must stay secret: with it, surrogates can be turned
    back. Returns a row per input row: ``id``, ``text`` and ``replaced``, the
    kind and surrogate of each piece in order. A missing text stays missing, and
    other columns are not read.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(None, None) if t is None else replace_all(t, key) for t in texts]
            yield pd.DataFrame(
                {"text": [new for new, _ in rows], "replaced": [[(kind, made) for kind, _, made in done or []] for _, done in rows]}
            )

    change = F.pandas_udf(run, "text string, replaced array<struct<kind:string,surrogate:string>>")
    hinted = F.when(F.col(text).rlike(HINT), F.col(text))
    changed = docs.select(F.col(id).alias("id"), F.col(text).alias("old"), change(hinted).alias("new"))
    return changed.select(F.col("id").alias(id), F.coalesce("new.text", "old").alias(text), "new.replaced")


def collisions(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Surrogates that stand for several originals, as ``kind``, ``surrogate`` and ``originals``.

    Empty by design; originals that differ only in case count as one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {(kind, old.lower(), new.lower()) for t in batch["text"] for kind, old, new in replace_all(t, key)[1]}
            yield pd.DataFrame(found, columns=["kind", "original", "surrogate"])

    hinted = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(HINT))
    found = hinted.mapInPandas(run, "kind string, original string, surrogate string").distinct()
    return found.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals")).where("originals > 1")
