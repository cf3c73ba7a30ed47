"""Personal data replaced by format-preserving pseudonyms.

Each value is read as a number within the range of its format and moved by a
keyed Feistel permutation of that range. Equal values therefore get equal
pseudonyms in all documents, different values stay different, and who holds the
key can reverse it. Check digits and calendar dates stay valid.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cinetrail.llm.common import id_and_text, map_batches

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
LAST_DAY = datetime.date(2099, 12, 31).toordinal()

_PATTERNS = {
    # Bounded as in the mail standard, so that long runs of letters take linear time.
    "email": r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,63}",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
             r"|(?<![\d+])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in _PATTERNS.items()))
# Sizes of the digit groups in which card numbers are usually written.
_CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)}
_GROUPS = re.compile(r"\d+(?:[ -]\d+)*")
_HINT = re.compile(r"@|\d[\d .()-]{6,}")


def permute(value: int, size: int, key: bytes, tweak: str, reverse: bool = False) -> int:
    """Keyed one-to-one map of ``range(size)``: an alternating Feistel network with cycle walking."""
    width = max(2, (size - 1).bit_length())
    low = width // 2
    high = width - low

    def mixed(step: int, half: int, bits: int) -> int:
        data = f"{tweak}:{size}:{step}:{half}".encode()
        digest = hashlib.shake_256(key + b":" + data).digest((bits + 7) // 8)
        return int.from_bytes(digest, "big") & ((1 << bits) - 1)

    while True:
        left, right = value >> low, value & ((1 << low) - 1)
        for step in (reversed(range(ROUNDS)) if reverse else range(ROUNDS)):
            if step % 2:
                right ^= mixed(step, left, low)
            else:
                left ^= mixed(step, right, high)
        value = left << low | right
        if value < size:  # otherwise outside the format: walk on
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus it a valid card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _digits(text: str, change: Callable[[str], str]) -> str:
    """``text`` with its digits changed as one string and all else in place."""
    new = iter(change("".join(c for c in text if c.isdigit())))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _number(digits: str, key: bytes, kind: str, reverse: bool) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, kind, reverse)).zfill(len(digits))


def _email(value: str, key: bytes, reverse: bool) -> str:
    """Letters become letters and digits digits; the top-level domain stays."""
    body, dot, top = value.rpartition(".")
    radix = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in body]
    number, size = 0, 1
    for c, r in zip(body, radix):
        number = number * r + (int(c) if r == 10 else ord(c.lower()) - 97 if r == 26 else 0)
        size *= r
    shape = re.sub("[a-zA-Z]", "a", re.sub("[0-9]", "0", body))
    number = permute(number, size, key, f"email:{shape}:{top.lower()}", reverse)
    new = []
    for c, r in zip(reversed(body), reversed(radix)):
        number, digit = divmod(number, r)
        plain = str(digit) if r == 10 else chr(97 + digit) if r == 26 else c
        new.append(plain.upper() if c.isupper() else plain)
    return "".join(reversed(new)) + dot + top


def _pseudonym(kind: str, value: str, key: bytes, reverse: bool) -> str | None:
    """The pseudonym of a value, or None where it only looks like its kind."""
    if kind == "email":
        return _email(value, key, reverse)
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        moved = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, reverse)
        return ".".join(map(str, moved.to_bytes(4, "big")))
    if kind == "date":
        try:
            day = datetime.date.fromisoformat(value).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        moved = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind, reverse)
        return datetime.date.fromordinal(FIRST_DAY + moved).isoformat()
    if kind == "social":
        if not _is_social(value):
            return None
        while True:  # a number outside the valid areas is moved on
            value = _digits(value, lambda d: _number(d, key, kind, reverse))
            if _is_social(value):
                return value
    if kind == "phone":
        head = re.match(r"\+\d{1,3}(?=[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}$)", value)
        head = head[0] if head else ""
        return head + _digits(value[len(head):], lambda d: _number(d, key, kind + head, reverse))
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:  # an account number without check digit
        return _digits(value, lambda d: _plain_account(d, key, reverse))

    def card(d: str) -> str:
        body = _number(d[:-1], key, kind, reverse)
        return body + luhn_digit(body)

    return _digits(value, card)


def _plain_account(digits: str, key: bytes, reverse: bool) -> str:
    while True:  # stays among the numbers without valid check digit, so that it can be told apart
        digits = _number(digits, key, "account", reverse)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return digits


def _is_social(value: str) -> bool:
    area, group, serial = value.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _number_span(groups: str, matched: int) -> tuple[int, int]:
    """Where the card or account number stands among digit groups, of which ``matched`` characters look like one.

    A group that is long enough stands alone. Otherwise whole groups with a valid
    check digit count, first those in usual sizes, which may go on behind the match.
    Without any, all that matched is one number.
    """
    spans = [group.span() for group in re.finditer(r"\d+", groups)]
    found = []
    for i, (start, _) in enumerate(spans):
        sizes = []
        for low, end in spans[i:]:
            sizes.append(end - low)
            total = sum(sizes)
            if start >= matched or total > 19:
                break
            usual = tuple(sizes) in _CARD_GROUPS
            if total < 13 or (end > matched and not usual):
                continue
            digits = re.sub(r"\D", "", groups[start:end])
            if len(sizes) == 1 or luhn_digit(digits[:-1]) == digits[-1]:
                found.append((len(sizes) > 1, not usual, total if usual else -total, start, end))
    return min(found)[-2:] if found else (0, matched)


def _card(text: str, match: re.Match, key: bytes, reverse: bool) -> tuple[int, int, str]:
    """Start, end and pseudonym of the number in a match, without short numbers beside it."""
    # 60 characters are enough to see whether a second number follows.
    groups, matched = _GROUPS.match(text, match.start(), match.start() + 60)[0], len(match[0])
    if sum(map(str.isdigit, groups)) >= 26:  # room for two numbers: the next one is not touched
        groups = match[0]
    start, end = _number_span(groups, matched)
    new = groups[start:end]
    while True:  # moved on until it is found in the same place, so that it can be reversed
        new = _pseudonym("card", new, key, reverse)
        if _number_span(groups[:start] + new + groups[end:], matched) == (start, end):
            return match.start() + start, match.start() + end, new


def replace_values(text: str, key: bytes, reverse: bool = False) -> tuple[str, list[str]]:
    """``text`` with all personal values replaced, and the kinds of the values in order."""
    if not _HINT.search(text):
        return text, []
    parts, kinds, at = [], [], 0
    while match := _ANY.search(text, at):
        if match.lastgroup == "card":
            start, end, new = _card(text, match, key, reverse)
        else:
            start, end = match.span()
            new = _pseudonym(match.lastgroup, match[0], key, reverse)
        if new is None:
            new = match[0]
        else:
            kinds.append(match.lastgroup)
        parts += [text[at:start], new]
        at = end
    return "".join(parts) + text[at:], kinds


def pseudonymized(documents: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its personal values replaced.

    Covers e-mail and network addresses, ISO dates, social security, phone, card and
    account numbers. Returns ``doc_id, text`` and ``kinds``, the kind of each
    replaced value in text order. A null text comes back empty; repeated rows and
    null ids come back as they are.
    """
    rows = id_and_text(documents, id_col, text_col)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done = [replace_values(text.as_py(), key) for text in batch.column("text")]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array([t for t, _ in done], pa.string()),
                               "kinds": pa.array([k for _, k in done], pa.list_(pa.string()))})

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                  "text string, kinds array<string>")
