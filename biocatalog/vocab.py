"""Controlled vocabularies used to name and check catalog rows.

Every table here is small and fixed, so operators turn them into literal
map expressions (``element_at(map, key)``) instead of joins: the lookup then
runs inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

import math

# Sample types known to the current (v3) catalog: sample type text as the metadata service
# writes it, short name, one-letter-ish sample code. Exact, case-sensitive text.
SAMPLE_TYPES_V3: list[tuple[str, str, str]] = [
    ("Blood Derived Normal", "blood_normal", "N"),
    ("Solid Tissue Normal", "tissue_normal", "A"),
    ("Primary Tumor", "tumor", "T"),
    ("Tumor", "tumor", "T"),
    ("Additional - New Primary", "tumor", "T"),
    ("Buccal Cell Normal", "buccal_normal", "Nbc"),
    ("Primary Blood Derived Cancer - Bone Marrow", "tumor_bone_marrow", "Tbm"),
    ("Primary Blood Derived Cancer - Peripheral Blood", "tumor_peripheral_blood", "Tpb"),
    ("Recurrent Tumor", "recurrent_tumor", "R"),
    ("Slides", "slides", "S"),
    ("FFPE Scrolls", "ffpe", "F"),
    ("FFPE Recurrent", "ffpe", "F"),
    ("Metastatic", "metastatic", "M"),
    ("Additional Metastatic", "additional_metastatic", "M"),
    ("Human Tumor Original Cells", "tumor_cells", "Tc"),
    ("Saliva", "Saliva", "V"),
    ("Neoplasms of Uncertain and Unknown Behavior", "unknown", "X"),
    ("Next Generation Cancer Model", "model", "L"),
    ("Post neo-adjuvant therapy", "therapy", "P"),
    ("unknown", "unknown", "X"),
]

# What the current catalog reads for a missing sample type.
UNKNOWN_SAMPLE_TYPE = "unknown"

# The legacy (v2) catalog knows only these sample types.
SAMPLE_TYPES_V2: list[tuple[str, str, str]] = [
    ("Blood Derived Normal", "blood_normal", "N"),
    ("Solid Tissue Normal", "tissue_normal", "A"),
    ("Primary Tumor", "tumor", "T"),
    ("Tumor", "tumor", "T"),
    ("Buccal Cell Normal", "buccal_normal", "Nbc"),
    ("Primary Blood Derived Cancer - Bone Marrow", "tumor_bone_marrow", "Tbm"),
    ("Primary Blood Derived Cancer - Peripheral Blood", "tumor_peripheral_blood", "Tpb"),
    ("Recurrent Tumor", "recurrent_tumor", "R"),
]

# Legacy annotation codes: exact (trimmed) aliquot annotation text of the metadata service and
# its code, in the order the legacy catalog tests them.
ANNOTATION_CODES_V2: list[tuple[str, str]] = [
    ("Duplicate item: CCRCC Tumor heterogeneity study aliquot", "HET"),
    ("Duplicate item: Additional DNA for PDA Deep Sequencing", "DEEP"),
    ("Duplicate item: Additional DNA requested", "ADNA"),
    ("Duplicate item: Additional RNA requested", "ARNA"),
    ("Duplicate item: PDA Pilot - bulk-derived DNA", "BULK"),
    ("Duplicate item: PDA Pilot - core-derived DNA", "CORE"),
    ("Duplicate item: Replacement RNA Distribution - original aliquot failed", "RRNA"),
    ("Duplicate item: Replacement DNA Distribution - original aliquot failed", "RDNA"),
    ("Duplicate item: UCEC BioTEXT Pilot", "BIOTEXT"),
    ("Duplicate item: UCEC LMD Heterogeneity Pilot", "LMD"),
    ("Additional DNA Distribution - Additional aliquot", "ADD"),
    ("PDA BIOTEXT RNA", "BIOTEXT"),
    ("Replacement DNA Aliquot", "RDNA"),
    ("Duplicate item: Replacement RNA aliquot per UNC request", "RDNA"),
    ("Original DNA Aliquot", "ODNA"),
    ("Duplicate item: PDA BIOTEXT DNA", "BIOTEXT"),
    ("Duplicate item: PDA BioTEXT RNA", "BIOTEXT"),
    ("Duplicate item: Supplementary DNA Aliquot", "ADNA"),
    ("Duplicate item: Replacement DNA Aliquot", "RDNA"),
    (
        "Duplicate item: No new shipment/material. DNA aliquot resubmission for Broad "
        "post-harmonization sequencing and sample type mismatch correction.",
        "RDNA",
    ),
    ("Duplicate item: Replacement RNA Aliquot", "RRNA"),
    ("Duplicate Item: CHOP GBM Duplicate Primary Tumor DNA Aliquot", "ADNA"),
    ("Duplicate Item: CHOP GBM Duplicate Primary Tumor RNA Aliquot", "ARNA"),
    ("Duplicate Item: CHOP GBM Duplicate Recurrent Tumor DNA Aliquot", "ADNA"),
    ("Duplicate Item: CHOP GBM Duplicate Recurrent Tumor RNA Aliquot", "ARNA"),
    ("Duplicate Item: CHOP GBM Triplicate Primary Tumor DNA Aliquot", "ADNA"),
    ("Duplicate Item: CHOP GBM Triplicate Primary Tumor RNA Aliquot", "ARNA"),
    ("Duplicate Item: CHOP GBM Triplicate Recurrent Tumor DNA Aliquot", "ADNA"),
    ("Duplicate Item: CHOP GBM Triplicate Recurrent Tumor RNA Aliquot", "ARNA"),
    ("This entity was not yet authorized to be released by the submitters", "UNAV"),
]

# Code given to an annotation that is not in the dictionary.
UNKNOWN_ANNOTATION_CODE = "UNK"

# Library strategies and the kind of submitted reads they lead to.
ALIGNED_STRATEGIES = ["WGS", "WXS", "Targeted Sequencing"]
UNALIGNED_STRATEGIES = ["RNA-Seq", "miRNA-Seq", "ATAC-Seq", "scRNA-Seq", "HiChIP", "scATAC-Seq"]

# Spelling of experimental strategies: in the v3 catalog column, and in the
# dataset / sample names of both catalogs.
STRATEGY_V3 = {"Targeted Sequencing": "Targeted_Sequencing", "Methylation Array": "Methylation_Array"}
STRATEGY_NAME_PART = {"Targeted Sequencing": "Targeted", "Methylation Array": "MethArray"}

# RNA-Seq BAM labels by file-name substring, in priority order.
RNA_BAM_LABELS_V3 = ["chimeric", "transcriptome", "genomic"]
RNA_BAM_LABELS_V2 = ["transcriptome", "genomic", "chimeric"]

# v3 annotation classes: (lower-case substring, class) by priority; other
# text is ANN and no annotation is ALQ.
ANNOTATION_CLASSES = [("replacement", "REP"), ("additional", "ADD"), ("duplicate item", "DUP")]

# Text spellings of a missing value in flat tables.
NULL_SPELLINGS = ["None", "null", ""]


# --- Hashids (public algorithm, default alphabet, empty salt, no minimum
# length), restricted to encoding a single non-negative integer. ---

HASHIDS_DEFAULT_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ1234567890"
HASHIDS_DEFAULT_SEPARATORS = "cfhistuCFHISTU"


def _consistent_shuffle(alphabet: str, key: str) -> str:
    chars = list(alphabet)
    v = p = 0
    for i in range(len(chars) - 1, 0, -1):
        c = ord(key[v % len(key)])
        p += c
        j = (c + v + p) % i
        chars[i], chars[j] = chars[j], chars[i]
        v += 1
    return "".join(chars)


def _hashids_alphabet() -> str:
    """Alphabet left after separators and guards are taken out (empty salt)."""
    alphabet = "".join(ch for ch in HASHIDS_DEFAULT_ALPHABET if ch not in HASHIDS_DEFAULT_SEPARATORS)
    guard_count = math.ceil(len(alphabet) / 12)
    return alphabet[guard_count:]


HASHIDS_ALPHABET = _hashids_alphabet()

# For each lottery character index k, the digit alphabet used after it.
HASHIDS_DIGIT_TABLES = [
    _consistent_shuffle(HASHIDS_ALPHABET, (HASHIDS_ALPHABET[k] + HASHIDS_ALPHABET)[: len(HASHIDS_ALPHABET)])
    for k in range(len(HASHIDS_ALPHABET))
]


def hashids_encode(n: int) -> str:
    """Plain-Python encoder, used to check the column expression in tests."""
    base = len(HASHIDS_ALPHABET)
    k = n % 100 % base
    digits = HASHIDS_DIGIT_TABLES[k]
    out = ""
    while True:
        out = digits[n % base] + out
        n //= base
        if n == 0:
            break
    return HASHIDS_ALPHABET[k] + out
