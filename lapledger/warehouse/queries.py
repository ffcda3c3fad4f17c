"""Build warehouse tables directly from an archive export.

Each function writes its table under ``warehouse_dir``, which defaults to a new shared directory. It returns both
the loaded rows and those quarantined for key violations.
"""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.frames import records_to_dataframe
from lapledger.runtime import new_output_path
from lapledger.schemas import WAREHOUSE
from lapledger.sources.archive import typed_tables
from lapledger.sources.store import TableStore
