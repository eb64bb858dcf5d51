"""Personal data replaced by surrogates of the same kind and form.

Found are e-mail addresses, phone numbers, IPv4 and IPv6 addresses, card numbers, bank accounts (IBAN),
US social security numbers, secrets such as API keys, and names that follow a form of address. Every character that carries information is
replaced by one of its own class: digits by digits, vowels by vowels, consonants by consonants,
in their script and case. Punctuation, country codes, titles, and the ending of a name, which shows
its gender in many languages, stay. So a surrogate has the form of the original and its length.

The surrogates of one kind and form are a keyed permutation of all its values (a Feistel network over
their number). This keeps references intact in the whole corpus without a table of the people
in it: the same original always gets the same surrogate. And two originals never share one: where the
network leaves the values of that form, or the check digits of a card or account no longer fit as they did, the
collision check walks on along the permutation until it does.

Phone numbers are found with a country code, with an area code in brackets, or in the groups that
national numbers are written in: 555-867-5309, 030 1234567, 020 7946 0958, 01 23 45 67 89. Not found are
national numbers without groups and local ones without an area code, such as 867-5309, as they look
like any other number or range.

Each part of a name has a surrogate of its own, so "Mrs. Anna Kovalenko", "Mrs. Kovalenko" and "Anna"
still agree. A part that follows a form of address anywhere in a document is replaced in all of it,
wherever it is capitalized, even if it means something else there, as "May" does. Not found are
people who never have a form of address in the document, a name's third word or one after an initial's
full stop, and mentions in lower case or with another ending. A part of two or three letters has few
surrogates and may get itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.words import slices

TITLES = {
    # Forms of address before a name.
    "English": ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Professor"),
    "German": ("Herr", "Herrn", "Frau"),
    "French": ("Monsieur", "Madame", "Mademoiselle", "Mme", "Mlle"),
    "Spanish": ("Señor", "Señora", "Señorita", "Sr", "Sra"),
    "Russian": ("Господин", "Госпожа"),
}
TITLE = rf"(?:{'|'.join(t for some in TITLES.values() for t in some)})\.?"
# Names start with a letter that isn't a small one; some scripts have no small letters.
SMALL = "".join(chr(c) for c in range(0x2000) if chr(c).islower())
CAPITAL = rf"(?=[^\W\d_])(?![{SMALL}])"
# A part of a name; the 's of a possessive is none, nor does a hyphen belong to one.
NAME_PART = r"(?!(?<=['’])[sS]\b)\w+(?:['’](?![sS]\b)\w+)*"
NAME_WORD = rf"(?!{TITLE}(?!\w)){CAPITAL}[^\W\d_][\w'’-]*"
SECRET_BEGINNINGS = ("AKIA", "ghp_", "sk-")
IPV6 = (
    r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
)
# Country, check digits and account, in one run or in fours.
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?!\w)"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
# In one run of digits, or in fours (with a rest) or as 4-6-5, as cards print them.
NUMBER = r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\w|\.\d)"
NATIONAL = "|".join([
    *(rf"(?:1{gap})?[2-9]\d\d{gap}\d{{3}}{gap}\d{{4}}" for gap in (" ", r"\.", "-")),
    *(rf"0[1-9](?:{gap}\d\d){{4}}" for gap in (" ", r"\.", "-")),
    # Area code and number; their lengths leave out dates, months with a year, and times of day.
    r"0\d{4}[ /-]\d{4,8}", r"0\d{2,3}[ /-]\d{5,8}", r"0\d[ /-]\d{7,8}",
    r"0\d{1,4}[ /-]\d{3}[ -](?:\d{3,4}|\d\d[ -]\d\d)", r"0\d\d[ /-]\d{4}[ -]\d{4}", r"0\d \d{4} \d{4}",
])
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": IP,
    "ipv6": IPV6,
    "iban": IBAN,
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    # A phone number ends where an address or a card number begins.
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d[ .-])?|\(\d{2,4}\)[ .-]?)"
    rf"\d{{2,5}}(?:[ .-]?(?!{IP}|{NUMBER}(?! \d{{4}}))\d{{2,5}}){{1,4}}(?!\d)"
    rf"|(?=\d)(?<![\w+])(?<!\w-)(?<!\d[.,:/])(?!{NUMBER})(?:{NATIONAL})(?!\w|[.,:]\d)",
    "number": NUMBER,
    "secret": rf"(?<![0-9A-Za-z])(?:[0-9a-f]{{32,128}}|[0-9A-F]{{32,128}}|(?:{'|'.join(SECRET_BEGINNINGS)})[0-9A-Za-z]{{16,64}})(?![0-9A-Za-z])",
    "name": rf"(?<!\w)(?:{TITLE} )+{NAME_WORD}(?: {NAME_WORD})?",
}
# Characters that may stand for each other in names.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ", "ёєії", "ãåæąėęěőøõůűý", "çćčđłńňñřśšşťźżž",
    "".join(map(chr, range(0x4E00, 0x9FA6))),  # Chinese
)
CLASSES = [*LETTERS, *[s.upper() for s in LETTERS[:-1]], "0123456789"]
HEX_DIGITS = ["0123456789", "abcdef", "ABCDEF"]
OCTETS = {n: tuple(str(k) for k in range(256) if len(str(k)) == n) for n in (1, 2, 3)}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of places replaced.

    The same ``key`` gives the same surrogates in every run; keep it secret, as it could undo
    them. A null text stays null with 0 places; repeated rows are replaced alike; other columns are
    untouched, but for one named n_replaced, which is replaced.
    """
    docs = docs.drop("n_replaced")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[docs[c] for c in others]).alias("row"), docs["text"])
    schema = T.StructType([*rows.schema.fields, T.StructField("n_replaced", T.LongType())])
    done = rows.mapInArrow(_replace(key), schema)
    order = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return done.select(*order, "n_replaced")


def _replace(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = surrogates_for(key)
        for piece in (p for b in batches for p in slices(b, "text")):
            done = [(None, 0) if t is None else surrogates.replace(t) for t in piece.column("text").to_pylist()]
            texts, counts = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                ["row", "text", "n_replaced"],
            )

    return run


@lru_cache(maxsize=4)
def surrogates_for(key: str) -> Surrogates:
    """The worker's surrogates for a key."""
    return Surrogates(key)


class Surrogates:
    """Keyed surrogates for personal data in texts."""

    def __init__(self, key: str) -> None:
        self.key = blake2b(key.encode()).digest()
        any_kind = "|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items())
        self.pattern = re.compile(any_kind)
        self.pattern_or_word = re.compile(rf"{any_kind}|(?P<word>(?<!\w){CAPITAL}{NAME_PART})")
        self.titled = re.compile(PATTERNS["name"])
        self.titles = re.compile(rf"(?:{TITLE} )+")
        self.name_part = re.compile(NAME_PART)
        self.hint = re.compile(r"[\d@]")
        self.addresses = [t + end for some in TITLES.values() for t in some for end in " ."]
        self.beginnings = [*SECRET_BEGINNINGS, *self.addresses]
        self.of = lru_cache(maxsize=100_000)(self._of)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many places were replaced."""
        if not self._may_hold_any(text):
            return text, 0
        names = self._names(text)
        pattern = self.pattern_or_word if names else self.pattern
        n = 0

        def surrogate(found: re.Match) -> str:
            nonlocal n
            kind, original = found.lastgroup, found.group()
            if kind == "word" and _folded(original) not in names:
                return original
            n += 1
            if kind == "name":
                start = self.titles.match(original).end()
                return original[:start] + self.name_part.sub(lambda part: self.of("name", part.group()), original[start:])
            return self.of("name" if kind == "word" else kind, original)

        lines = text.split("\n")  # nothing that is looked for runs over a line's end
        for i, line in enumerate(lines):
            if names or self._may_hold_any(line):
                lines[i] = pattern.sub(surrogate, line)
        return "\n".join(lines), n

    def _names(self, text: str) -> set[str]:
        """Parts of the names that follow a form of address, folded; initials are too short to look for."""
        if not any(a in text for a in self.addresses):
            return set()
        names = (found.group()[self.titles.match(found.group()).end():] for found in self.titled.finditer(text))
        return {_folded(part) for name in names for part in self.name_part.findall(name) if len(part) > 1}

    def _may_hold_any(self, text: str) -> bool:
        """A quick look for a digit, an @ or a fixed beginning; most lines have none."""
        return self.hint.search(text) is not None or any(b in text for b in self.beginnings)

    def _of(self, kind: str, original: str) -> str:
        parts = _parts(kind, original)
        free = [(i, symbols) for i, (_, symbols) in enumerate(parts) if len(symbols) > 1]
        size = 1
        for _, symbols in free:
            size *= len(symbols)
        if size == 1:
            return original
        value = 0
        for i, symbols in free:
            value = value * len(symbols) + symbols.index(parts[i][0])
        form = f"{kind}:{','.join(str(len(s)) for _, s in free)}".encode()
        fits = CHECKS.get(kind)
        fitted = fits and fits(original)
        while True:
            value = self._permuted(value, size, form)
            out, rest = [p for p, _ in parts], value
            for i, symbols in reversed(free):
                rest, k = divmod(rest, len(symbols))
                out[i] = symbols[k]
            surrogate = "".join(out)
            if not fits or fits(surrogate) == fitted:
                return surrogate

    def _permuted(self, value: int, size: int, form: bytes) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(8):
                mixed = blake2b(form + b"%d:%d" % (turn, right), key=self.key[:64]).digest()
                left, right = right, left ^ (int.from_bytes(mixed) & mask)
            value = left << half | right
            if value < size:
                return value


def _parts(kind: str, original: str) -> list[tuple[str, tuple[str, ...]]]:
    """The original in pieces, each with the symbols that may replace it (itself alone: it stays)."""
    if kind == "ip":
        octets = [(o, OCTETS[len(o)]) for o in original.split(".")]
        return [p for octet in octets for p in (octet, (".", (".",)))][:-1]
    kept = 0
    if kind == "phone" and original.startswith("+"):
        kept = re.match(r"\+\d{1,3}?(?=\D)|\+\d", original).end()
    elif kind == "iban":
        kept = 2
    elif kind == "email":
        kept = -len(original.rpartition(".")[2])
    elif kind == "secret":
        kept = next((len(p) for p in SECRET_BEGINNINGS if original.startswith(p)), 0)
        symbols = "0123456789abcdef" if not kept else "0123456789abcdefghijklmnopqrstuvwxyz"
        upper = original == original.upper() and not kept
        classes = [symbols.upper() if upper else symbols] if not kept else [symbols[:10], symbols[10:], symbols[10:].upper()]
        return [(c, (c,) if i < kept else _class(c, classes)) for i, c in enumerate(original)]
    stays = range(kept) if kept >= 0 else range(len(original) + kept, len(original))
    last = {m.end() - 1 for m in re.finditer(r"\w{2,}", original)} if kind == "name" else ()
    classes = HEX_DIGITS if kind == "ipv6" else CLASSES
    return [(c, (c,) if i in stays or i in last else _class(c, classes)) for i, c in enumerate(original)]


def _folded(name: str) -> str:
    """The name as it is looked up: in any case and with either apostrophe it is the same."""
    return name.lower().replace("’", "'")


def _class(char: str, classes: list[str]) -> tuple[str, ...]:
    return next((tuple(s) for s in classes if char in s), (char,))


def _check_digit_fits(number: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _account_fits(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


# Kinds with check digits: valid originals get valid surrogates.
CHECKS = {"number": _check_digit_fits, "iban": _account_fits}
