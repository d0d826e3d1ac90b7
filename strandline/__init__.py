"""strandline: short-read cohort genomics on Spark DataFrames.

Every step of a read-to-report workflow (read cleaning, duplicate marking,
mapping statistics, gVCF merging, normalisation, filtering, annotation and
allele-frequency reporting) is a plain function from DataFrames to
DataFrames.  The plans are declared with the DataFrame API so that Catalyst
prunes columns, pushes filters into the Parquet scan and picks join
strategies; Python on executors is limited to a few Arrow-batched helpers.

Sub-packages:

* ``sources``   -- reading and writing tables (FASTQ manifests, GFF, BED, VCF, TSV).
* ``functions`` -- column expressions shared by operators (qualities, CIGAR,
  sequences, genotypes, interval joins).
* ``operators`` -- the individual DataFrame transformations.
* ``plans``     -- jobs that chain operators over a folder of input tables and
  write their results.
* ``streaming`` -- incremental versions of the read and flag statistics.
"""

__version__ = "0.1.0"
