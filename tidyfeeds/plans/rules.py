"""Examples of user-written rules for the operator slots of a spec.

A rule is any callable that returns a ``Column``.  Built-in functions keep
the work inside the JVM; when Python is needed, a vectorised pandas UDF
(Arrow batches, not rows) fits the same slot.
"""

import pandas as pd
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def title_case(names: pd.Series) -> pd.Series:
    """Trimmed names in title case ('MERVANQUI' → 'Mervanqui')."""
    return names.str.strip().str.title()
