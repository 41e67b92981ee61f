"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits, dealt into three segments. Two fingerprints that
differ in at most two bits agree wholly in at least one segment, and the next
segment then differs in at most two bits. The binary Golay code (23 bits, 4,096
codewords, every word within 3 bits of exactly one) turns that second segment
into a few codeword numbers such that two segments at distance 2 or less
always have one in common: the word half-way between them decodes to it. The
whole segment and one such number form a key; fingerprints that share a key
are joined and their distance is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.batches import by_slices
from biocatalog.llm.components import components
from biocatalog.llm.storage import stored
from biocatalog.operators.joins import hot_keys, join_facts

# Start and width of the three segments of a fingerprint.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
# Largest number of differing bits at which the keys find every pair.
MAX_BITS = 2
# Keys with more fingerprints than this are resolved by midpoints, not by a join.
JOIN_LIMIT = 32
# Generator polynomial of the (23, 12) Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
# Shingles hashed at once.
SHINGLES = 100_000


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half
    of the shingles' XXH64 hashes. Fewer words than a shingle form one shingle;
    no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES):
        to = min(count, at + SHINGLES)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1 : to + width - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit number) of every whole
    text. A null text counts as empty."""

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        raw = data.tobytes()
        prints = [fingerprint(raw[a:b], shingle_words, seed) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return pa.record_batch([rows.column("doc_id"), np.array(prints, np.uint64).view(np.int64)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(by_slices("text", work), f"doc_id {kind}, fingerprint bigint")


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error of at most three bits
    that belongs to each syndrome."""
    checks = np.arange(4096) << 11
    for bit in range(22, 10, -1):
        checks = np.where(checks >> bit & 1, checks ^ (GENERATOR << (bit - 11)), checks)
    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[checks[error >> 11] ^ (error & 2047)] = error
    return checks, errors


CHECKS, ERRORS = _golay_tables()


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """Number (0 to 4095) of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[CHECKS[words >> 11] ^ (words & 2047)]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The search keys of fingerprints, each with its fingerprint's position."""
    values = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    all_keys, positions = [], []
    for exact in range(3):
        near = (exact + 1) % 3
        flips = np.array([0, *(1 << b for b in range(SEGMENTS[near][1]))])
        numbers = np.sort(codeword_numbers(values[near][:, None] ^ flips), axis=1)
        new = np.ones(numbers.shape, bool)
        new[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
        at, column = np.nonzero(new)
        all_keys.append((exact << 34) | (values[exact][at] << 12) | numbers[at, column])
        positions.append(at)
    return np.concatenate(all_keys), np.concatenate(positions)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints (column
    ``fingerprint``) at ``max_bits`` (0 to 2) or fewer differing bits, directly
    or through others at such a distance.

    Keys shared by few fingerprints are joined and each pair is verified. For
    the rest, where whole clusters share a key, each fingerprint is sent to
    itself and its 64 one-bit neighbours: those that meet at one place, 65 at
    most, are within two bits of each other, and two at a distance of two
    always meet. A chain to the smallest of them replaces their pairs."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def keyed(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(own), 10_000):
                part = own[at : at + 10_000]
                key, position = keys(part)
                yield pa.record_batch([key, part[position]], ["key", "fingerprint"])

    rows = prints.select("fingerprint").mapInArrow(keyed, "key bigint, fingerprint bigint")
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    sizes = stored(sizes, "simhash-keys")
    shared = stored(join_facts(rows, sizes, "key", hot=hot_keys(sizes, ["key"], "size")), "simhash-shared")

    few = shared.filter(F.col("size") <= JOIN_LIMIT)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    joined = pairs.filter((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b")

    crowded = shared.filter(F.col("size") > JOIN_LIMIT).select("fingerprint").distinct()
    flips = [0, *(1 << b for b in range(63)), -(1 << 63)] if max_bits else [0]
    flipped = crowded.select("fingerprint", F.explode(F.array(*[F.lit(flip).cast("bigint") for flip in flips])).alias("flip"))
    met = flipped.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
    if max_bits < MAX_BITS:
        chained = met.join(crowded.withColumnRenamed("fingerprint", "place"), "place").select(F.col("place").alias("a"), F.col("fingerprint").alias("b"))
    else:
        groups = met.groupBy("place").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
        chained = groups.select("a", F.explode("all").alias("b"))
    return joined.union(chained.filter("a < b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: its fingerprint (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links between
    fingerprints at ``max_bits`` or fewer differing bits.

    Null and wordless texts have fingerprint zero and are linked like others.
    Repeated rows give repeated results; a null ``doc_id`` never names a
    component unless it has no other. Other columns are ignored."""
    own = stored(fingerprints(docs, shingle_words, seed), "simhash-prints")
    prints = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")), "simhash-distinct")
    roots = components(links(prints, max_bits))
    labelled = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("size"))
    smallest = stored(smallest, "simhash-components")
    members = join_facts(labelled.select("fingerprint", "root"), smallest, "root", hot=hot_keys(smallest, ["root"], "size"))
    found = join_facts(own, members.select("fingerprint", "component_id"), "fingerprint", hot=hot_keys(prints, ["fingerprint"], "rows"), spread_by=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
