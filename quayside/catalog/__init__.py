"""Ready-made reports and jobs over an ingestion data set.

Each function takes a SparkSession and the folder holding the data set's
Parquet tables (``control_config``, ``run_log``, ``src_orders``,
``tgt_orders``, ``landed_orders``, ``src_order_details``, ``src_projects``,
``copy_task_docs``) and returns a DataFrame.  Jobs that write do so in a new
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def report_sql(name: str) -> str:
    """Text of the check SQL file ``<name>.sql`` kept beside these reports.

    Each file states, in plain SQL over the data set's tables (as views under
    their own names), what one report returns; tests compare the two.
    """
    return (_HERE / f"{name}.sql").read_text()
