"""starforge: dimensional-warehouse building blocks on Spark DataFrames.

Stage raw extracts, record row lineage, assign stable surrogate keys, maintain
slowly changing dimensions (types 0 to 4), load facts by snapshot merge or by
date window, quarantine rows whose keys do not resolve, check and cascade
referential integrity, and report on star schemas.  Every operator is a
function from DataFrames to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
