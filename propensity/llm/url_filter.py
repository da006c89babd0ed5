"""URL allowlist and blocklist filtering with a bit-parallel wildcard automaton.

Rules are concatenated into a bit vector of 64-bit words, with one bit per pattern position. Each
input byte advances all rules at once using a shift and two masks: Shift-And with self-loops, as in
Navarro and Raffinot, "Flexible Pattern Matching in Strings" (2002). Matching is linear in the URL
length regardless of wildcards and requires no shuffle.

Long rule lists are split across size-limited automata, and a task holds only one at a time. Rules
with a literal domain are sharded by it, so a URL runs through few automata even for a long list.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_extract, struct, translate

from propensity.errors import InvalidInputError
from propensity.llm.arrays import Ragged, apply_blockwise
from propensity.llm.documents import sanitise_text

ALLOW, BLOCK = "allow", "block"
# An automaton's masks use 64 bytes per pattern position.
POSITIONS_PER_AUTOMATON = 1 << 14

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATE_WORDS_PER_BLOCK = 1 << 16

_ANY_BYTE = np.arange(256)
_HOST_BYTES = _ANY_BYTE[_ANY_BYTE != ord("/")]
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a host or its subdomains whose path starts with the rule's path.

    In both parts, ``*`` matches any number of characters and ``?`` matches one; host wildcards
    never match into the path. Host matching is ASCII case-insensitive. A URL with no path matches
    an empty rule path but not ``/``.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise InvalidInputError(
                f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}."
            )
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise InvalidInputError(f"{self.name!r} is not a host followed by a path.")

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Parse a rule such as ``block ads*.example.com/banners/``."""
        verdict, _, pattern = line.strip().partition(" ")
        host, slash, path = pattern.strip().partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        """The rule's host and path pattern, without the verdict."""
        return self.host + self.path

    def globs(self) -> list[bytes]:
        """Return canonical URL prefix globs for the host and for its subdomains.

        A canonical URL consists of the host, a ``/`` delimiter, and the path.
        """
        glob = self.host.encode().lower() + b"/" + self.path.encode()
        return [glob, b"*." + glob]


class GlobAutomaton:
    """Finds the first glob in a list that matches a prefix of a text.

    Each glob has a start bit and one bit per byte it must consume. A wildcard before the glob's
    first ``/`` does not match a ``/``.
    """

    def __init__(self, globs: Ragged) -> None:
        data = globs.values
        glob_of_byte = globs.owners()
        glob_ids = np.arange(len(globs))
        is_star = data == ord("*")
        is_qmark = data == ord("?")
        n_read, n_slashes = (
            np.append(0, np.cumsum(hits)) for hits in (~is_star, data == ord("/"))
        )
        bits = n_read[1:] + glob_of_byte
        in_path = n_slashes[1:] > n_slashes[globs.bounds[glob_of_byte]]
        self.last_bits = n_read[globs.bounds[1:]] + glob_ids
        n_words = (n_read[-1] + len(globs)) // 64 + 1

        def to_mask(positions: np.ndarray) -> np.ndarray:
            flags = np.bincount(positions, minlength=64 * n_words) > 0
            return np.packbits(flags, bitorder="little").view("<u8")

        self.initial, self.final = to_mask(
            n_read[globs.bounds[:-1]] + glob_ids
        ), to_mask(self.last_bits)
        self.enters, self.stays = np.zeros((2, 256, n_words), np.uint64)
        words, offsets = np.divmod(bits[~is_star & ~is_qmark], 64)
        np.bitwise_or.at(
            self.enters, (data[~is_star & ~is_qmark], words), 1 << offsets.view("u8")
        )
        for in_part, allowed in ((~in_path, _HOST_BYTES), (in_path, _ANY_BYTE)):
            self.stays[allowed] |= to_mask(bits[is_star & in_part])
            self.enters[np.setdiff1d(allowed, _CONTINUATION_BYTES)] |= to_mask(
                bits[is_qmark & in_part]
            )
        self.stays[_CONTINUATION_BYTES] |= to_mask(bits[is_qmark])

    def first_matches(self, texts: Ragged) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none match."""
        first_match = np.full(len(texts), len(self.last_bits))
        batch_size = max(1, _STATE_WORDS_PER_BLOCK // len(self.final))
        for start in range(0, len(texts), batch_size):
            accepted = self._run(
                texts.values, texts.bounds[start : start + batch_size + 1]
            )
            rows = np.flatnonzero(accepted.any(axis=1))
            word_index = (accepted[rows] != 0).argmax(axis=1)
            word = accepted[rows, word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
            first_match[start + rows] = np.searchsorted(self.last_bits, lowest_bit)
        return first_match

    def _run(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the accept states each text reaches, stopping early once no glob can match it."""
        reached = np.tile(self.initial, (len(bounds) - 1, 1))
        rows = np.flatnonzero(np.diff(bounds))
        state, offsets = reached[rows], bounds[rows]
        while len(rows):
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (shifted & self.enters[data[offsets]]) | (
                state & self.stays[data[offsets]]
            )
            reached[rows] |= state
            is_active = (offsets + 1 < bounds[rows + 1]) & state.any(axis=1)
            rows = rows[is_active]
            state = state[is_active]
            offsets = offsets[is_active] + 1
        return reached & self.final


class RuleIndex:
    """Rules in precedence order, sharded by domain. Shard -1 is checked for every URL."""

    def __init__(self, rules: Sequence[UrlRule], positions_per_automaton: int) -> None:
        self.globs = pa.array(
            [glob for rule in rules for glob in rule.globs()], pa.large_binary()
        )
        sizes = Ragged.from_arrow(self.globs).sizes
        self.n_shelves = int(sizes.sum()) // positions_per_automaton
        shards = np.repeat([self._shelf(rule.globs()[0]) for rule in rules], 2)
        self.automata = []
        for shard, glob_ids in _positions_by_value(shards).items():
            groups = _positions_by_value(
                np.cumsum(sizes[glob_ids]) // positions_per_automaton
            )
            self.automata += [(shard, glob_ids[group]) for group in groups.values()]

    def first_fits(self, canonical_urls: pa.Array) -> np.ndarray:
        """Return the index of each URL's first matching rule, or the rule count if none match."""
        first = np.full(len(canonical_urls), len(self.globs))
        urls = canonical_urls.cast(pa.binary()).to_pylist() if self.n_shelves else []
        rows_by_shard = _positions_by_value(np.array([*map(self._shelf, urls)]))
        rows_by_shard[-1] = np.arange(len(canonical_urls))
        for shard, glob_ids in self.automata:
            if (rows := rows_by_shard.get(shard)) is not None:
                automaton = GlobAutomaton(Ragged.from_arrow(self.globs.take(glob_ids)))
                matches = automaton.first_matches(
                    Ragged.from_arrow(canonical_urls.take(rows))
                )
                first[rows] = np.minimum(
                    first[rows], np.append(glob_ids, len(self.globs))[matches]
                )
        return first // 2

    def _shelf(self, canonical_url: bytes) -> int:
        """Return the shard for the domain, taken as the last two labels of the host.

        A rule with a literal domain shares that domain with every URL it matches.
        """
        domain = b".".join(canonical_url.partition(b"/")[0].rsplit(b".", 2)[-2:])
        is_literal = b"." in domain and b"*" not in domain and b"?" not in domain
        return (
            zlib.crc32(domain) % self.n_shelves if is_literal and self.n_shelves else -1
        )


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    distinct, counts = np.unique(values, return_counts=True)
    return dict(
        zip(distinct, np.split(np.argsort(values, kind="stable"), np.cumsum(counts)))
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(sanitise_text(url), _URL_PARTS, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitise_text(url), _URL_PARTS, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    positions_per_automaton: int = POSITIONS_PER_AUTOMATON,
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence; ties go to block rules, then to the first by name.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. A port or user name is treated as part of the host. Rows
    are evaluated independently on the untruncated URL, and empty input produces no rows. Existing
    columns with these four names are overwritten. ``positions_per_automaton`` does not affect the
    verdicts.
    """
    if default not in (ALLOW, BLOCK):
        raise InvalidInputError(f"A verdict is {ALLOW} or {BLOCK}, not {default!r}.")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_index = RuleIndex(ranked, positions_per_automaton)
    outcomes = pa.array(
        [*((rule.name, rule.verdict) for rule in ranked), (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    def match_urls(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(rule_index.first_fits(canonical_urls))

    parsed = pages.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    outcome = apply_blockwise(
        match_urls, concat_ws("/", "host", "path"), "rule string, verdict string"
    )
    row = col("row")
    for name in ("host", "path", "outcome.rule", "outcome.verdict"):
        row = row.withField(name.removeprefix("outcome."), col(name))
    return (
        parsed.withColumn("outcome", outcome).select(row.alias("row")).select("row.*")
    )
