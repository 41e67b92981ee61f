"""Column expressions: built-in Spark functions only, so every derivation
stays inside whole-stage code generation and needs no Python worker."""

from biocatalog.functions.text import (
    clean_nulls,
    literal_map,
    nullify,
    split_notes,
)
from biocatalog.functions.hashing import crc32_hex, crc32_hex_padded, hashids_decode, hashids_encode, cpt_number

__all__ = [
    "clean_nulls",
    "literal_map",
    "nullify",
    "split_notes",
    "crc32_hex",
    "crc32_hex_padded",
    "hashids_decode",
    "hashids_encode",
    "cpt_number",
]
