"""Secret scan: fixed patterns, and strings that compression cannot explain.

Three patterns find assignments of credentials, access key ids and long runs of
hexadecimal digits. A second look takes the other long strings that stand near a
word such as "token" or "authorization", or directly follow such a string, as the
lines of a private key do, and measures what each adds to the compressed size of
the text around it. The compressor knows a dictionary of
identifiers and the surrounding text, so names and phrases cost next to
nothing, while random keys cost nearly a byte for each character.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, texts_of

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Runs that are too short can't hide a longer one, so the lengths can stand in these two patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"auth|bearer|credential|passphrase|passw|private|pwd|secret|signature|token|key", re.ASCII | re.IGNORECASE)
# The last line of a key in armour, which may be too short for a candidate.
TAIL = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/=]+)(?=(?:\s|\\[nr])+-----END)")
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id authorization Bearer Basic password username credentials "
    "private_key public_key secret_key api_key apiKey signature certificate connection_string database_url "
    "configuration environment application development production implementation initialize parameters arguments "
    "request response session cookie header content-type application/json charset=utf-8 https://www. http://localhost "
    "function return import export default const static class public private protected interface boolean string integer "
    "undefined exception message timestamp created_at updated_at description identifier reference abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 ----------------"
)
# Known text for strings without digits: it lets the compressor learn how often words use each letter.
PROSE = (
    "when the system starts again, every user sees which of their settings were changed and what still has to be done. "
    "die Verwaltung der Einstellungen erfordert eine Genehmigung durch die zuständige Abteilung für Sicherheit. "
    "la configuration du logiciel est normalement effectuée par les responsables de la maintenance. "
    "max_retry_count, first_user_name and default_time_out are well-known, up-to-date and easy-to-read names of long-term options. "
    "las condiciones generales se establecen normalmente en la documentación correspondiente. "
)

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Matches of the three patterns as (kind, start, end) in code points."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def novelty(dictionary: str = IDENTIFIERS, level: int = 3):
    """A function (context, string) -> marginal compressed bytes per character."""
    primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=primed, write_content_size=False)
    size = lambda s: len(compressor.compress(s.encode("utf-8", "replace")))
    return lambda context, string: (size(context + string) - size(context)) / len(string)


def novel_spans(text: str, known: list[Span], cost, min_cost: float = 0.7, reach: int = 64) -> list[Span]:
    """Strings with letters that cost at least ``min_cost`` compressed bytes per
    character, outside ``known`` spans, and have a sensitive word near them or
    directly follow a known span or another string that does. The surrounding
    ``reach`` characters before and after count as known text."""
    found = []
    ends = sorted(b for _, _, b in known)
    # Known spans by their starts, each with the furthest end of those up to it.
    starts = sorted(a for _, a, _ in known)
    furthest = list(accumulate((b for _, _, b in sorted(known, key=lambda s: s[1])), max))
    sensitive_end = -1  # of the last string in a sensitive place

    def follows(start: int) -> bool:
        at = bisect_right(ends, start)
        end = max(sensitive_end, ends[at - 1] if at else -1)
        return 0 <= end and start - end <= reach and not any(c.isalnum() for c in text[end:start])

    for m in CANDIDATE.finditer(text):
        s, (start, end) = m[0], m.span()
        if not any(c.isalpha() for c in s) or (at := bisect_left(starts, end)) and furthest[at - 1] > start:
            continue
        before, after = text[max(0, start - reach):start], text[end:end + reach]
        if not (SENSITIVE.search(before) or SENSITIVE.search(after) or follows(start)):
            continue
        sensitive_end = end
        if not any(c.isdigit() for c in s):
            before, s = PROSE + before, s.lower() if s.isupper() else s
        if cost(before + after, s) >= min_cost:
            found.append(("novel", start, end))
    taken = {b for _, _, b in found} | set(ends)
    for end in sorted(taken) if "-----END" in text else ():
        if (m := TAIL.match(text, end)) and m.end() not in taken:
            found.append(("novel", *m.span(1)))
    return found


def secret_spans(text: str, cost) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and all spans; both by start, then kind."""
    order = lambda s: (s[1], KINDS.index(s[0]))
    base = base_spans(text)
    return sorted(base, key=order), sorted(base + novel_spans(text, base, cost), key=order)


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text: one row (doc_id, base, spans) for each
    row of ``docs``, where ``base`` holds the spans of the patterns and
    ``spans`` all of them, as ``kind:start:end`` joined by commas. A null or
    empty text has none; repeated rows give repeated results."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = novelty()
        for b in rows:
            both = [tuple(map(written, secret_spans(t, cost))) for t in texts_of(b.column(1))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([x for x, _ in both], pa.string()), pa.array([y for _, y in both], pa.string())],
                names=["doc_id", "base", "spans"])

    return map_batches(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")),
        batches, "doc_id long, base string, spans string")


def redact(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mask``; ``length_col``, if
    there is one, gets the new length. All rows and other columns stay."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = novelty()
        for b in rows:
            names, columns = b.schema.names, list(b.columns)
            at = names.index(text_col)
            texts = columns[at].to_pylist()
            changed = False
            for i, text in enumerate(texts):
                if text and (spans := secret_spans(text, cost)[1]):
                    out, done = [], 0
                    for _, start, end in spans:
                        if end > done:
                            out += [text[done:start], mask] if start >= done else []
                            done = end
                    texts[i], changed = "".join(out) + text[done:], True
            if changed:
                columns[at] = pa.array(texts, b.schema.field(at).type)
                if length_col in names:
                    k = names.index(length_col)
                    lengths = [len(t) if t is not None else n for t, n in zip(texts, columns[k].to_pylist())]
                    columns[k] = pa.array(lengths, b.schema.field(k).type)
            yield pa.RecordBatch.from_arrays(columns, schema=b.schema)

    return map_batches(docs, batches, docs.schema)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by pattern, a digest of the patterns'
    spans, and all spans."""
    found = scan(read_table(spark, folder, "documents"))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(F.col("base"), 256).alias("base_sha256"), "spans")
