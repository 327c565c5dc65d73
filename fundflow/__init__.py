"""Fund holdings analytics on Spark: clean prices, versioned holdings, AUM, revenue and flows."""

from fundflow.book import FundBook
from fundflow.operators.timeseries import Fill
from fundflow.session import build_session

__all__ = ["Fill", "FundBook", "build_session"]
