"""Export archive tables to data interchange formats."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.ordering import with_sorted_index
from lapledger.runtime import new_output_path
from lapledger.schemas import RAW
from lapledger.sources.archive import raw_tables
