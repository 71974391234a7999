"""Names that stand in for user ids and can't be traced back without a secret."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, functions as F


def pseudonym(user_id: Column, secret: str) -> Column:
    """A keyed checksum (HMAC-SHA-256) of the lower-case id, as hexadecimal text.

    The secret travels inside the function, so that no query plan or log shows it.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map({i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()})

    return keyed(F.lower(user_id))
