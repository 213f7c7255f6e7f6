"""Road-closure forecasting, staffing and diversion planning on Apache Spark."""

__version__ = "0.2.0"
