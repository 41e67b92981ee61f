"""Catalogs of genomic study data files, built as Spark jobs.

From a case list and the specimen, read-group and file tables of a study
(or from saved lookups of the metadata service), the jobs trace aliquots to
their sequencing and methylation files, name every file consistently and
produce project-wide catalogs, demographics, availability summaries and
data-quality reports over all cases at once.
"""
