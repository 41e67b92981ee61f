"""Legacy tags and names against a brute-force Python computation of the
same rules over the collected sf0.01 and odd tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import pytest

from biocatalog import vocab
from biocatalog.plans import jobs
from biocatalog.sources.tables import read_table

NULLS = {"None", "null", ""}
FOLDERS = ["sf0.01", "odd"]


def _clean(v):
    return None if v in NULLS else v


def _cpt_number(name):
    rest = name[3:]
    rest = re.sub(r"^([^_]*)_", r"\1", rest, count=1)
    return int(rest) if re.fullmatch(r"[0-9]+", rest) and int(rest) < 2**63 else None


def _hash_v2(name):
    if name.startswith("CPT"):
        n = _cpt_number(name)
        return None if n is None else vocab.hashids_encode(n)
    return "%08x" % zlib.crc32(name.encode("utf-8"))


def _code_v2(annotation):
    codes = dict(reversed(vocab.ANNOTATION_CODES_V2))
    return codes.get(annotation.strip(" "), vocab.UNKNOWN_ANNOTATION_CODE)


def _tag_v2(annotation, name):
    if annotation is None or annotation.strip() == "":
        return None
    h = _hash_v2(name)
    return None if h is None else f"{_code_v2(annotation)}_{h}"


def _aliquot_rows(spark, root):
    return [r.asDict() for r in read_table(spark, root, "aliquot_rows").collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_tags_and_their_decoding(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = {( r["case"], r["aliquot_submitter_id"], _clean(r["aliquot_annotation"])) for r in _aliquot_rows(spark, root)}
    expected = Counter(
        (case, name, _code_v2(ann), _tag_v2(ann, name)) for case, name, ann in rows if ann is not None and ann.strip() != ""
    )
    got = Counter(tuple(r) for r in jobs.tag_aliquots_v2(spark, root).collect())
    assert got == expected
    for r in jobs.decode_aliquot_tags(spark, root).collect():
        assert r.number == _cpt_number(r.aliquot_submitter_id)


def _suffixes(spark, root, files):
    rules = []
    for r in sorted(read_table(spark, root, "suffix_rules").collect(), key=lambda r: r.rule_order):
        if r.line.startswith("#"):
            continue
        tok = r.line.split()
        if len(tok) < 2:
            continue
        rules.append((tok[0], " ".join(tok[1:-1]) if len(tok) >= 3 else None, tok[-1]))
    keys = {(f["uuid"], f["aliquot_submitter_id"], f["experimental_strategy"]) for f in files}
    out = {}
    for uuid in {k[0] for k in keys}:
        parts = [s for key, strat, s in rules if strat is None and key == uuid]
        for u, aliquot, strategy in sorted(k for k in keys if k[0] == uuid):
            parts += [s for key, strat, s in rules if strat is not None and key == aliquot and strat in (strategy, "*")]
        if parts:
            out[uuid] = "".join(parts)
    return out


def _files(spark, root):
    out = []
    for source, table in (("submitted", "submitted_files"), ("harmonized", "harmonized_files"), ("methylation", "methylation_files")):
        for r in read_table(spark, root, table).collect():
            d = r.asDict()
            d["source"] = source
            d["alignment"] = d["alignment"] if d["alignment"] is not None else "NA"
            d.setdefault("channel", None)
            out.append(d)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_names_and_metadata_pairs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = _files(spark, root)
    suffix = _suffixes(spark, root, files)
    v2 = {t: c for t, _, c in vocab.SAMPLE_TYPES_V2}
    specimens = {
        (r["case"], r["aliquot_submitter_id"], r["sample_submitter_id"], _clean(r["sample_type"]), _clean(r["preservation_method"]), _clean(r["aliquot_annotation"]))
        for r in _aliquot_rows(spark, root)
    }
    file_rows = {tuple(sorted(f.items())) for f in files}
    names, pairs = Counter(), Counter()
    for frow in file_rows:
        f = dict(frow)
        for case, aliquot, sample, stype, _, ann in specimens:
            if (case, aliquot) != (f["case"], f["aliquot_submitter_id"]):
                continue
            fmt, fname, strategy = f["data_format"], f["file_name"], f["experimental_strategy"]
            rna_bam = strategy == "RNA-Seq" and fmt == "BAM"
            label = next((x for x in vocab.RNA_BAM_LABELS_V2 if x in fname), None)
            rtype = label if rna_bam else (f["channel"] if f["source"] == "methylation" else "NA")
            if fmt == "FASTQ":
                part = "R1" if "_R1" in fname else ("R2" if "_R2" in fname else None)
            elif fmt == "IDAT" or rna_bam:
                part = rtype
            else:
                part = ""
            code = v2.get(stype)
            tag = _tag_v2(ann, aliquot)
            if code is None or part is None:
                name = None
            else:
                pieces = [case, vocab.STRATEGY_NAME_PART.get(strategy, strategy), part or None, code, tag,
                          "hg38" if f["alignment"] == "harmonized" else None]
                name = ".".join(p for p in pieces if p is not None) + suffix.get(f["uuid"], "")
            names[(f["source"], case, aliquot, sample, f["uuid"], name)] += 1
            meta = " ".join(x for x in [f"sample_tag={tag}" if tag else None,
                                        f"local_meta={suffix[f['uuid']]}" if suffix.get(f["uuid"]) else None] if x)
            pairs[(f["source"], f["uuid"], sample, meta)] += 1
    assert Counter(tuple(r) for r in jobs.name_samples_v2(spark, root).collect()) == names
    assert Counter(tuple(r) for r in jobs.build_metadata_pairs(spark, root).collect()) == pairs
