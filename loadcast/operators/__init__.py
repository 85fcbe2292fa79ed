"""DataFrame -> DataFrame building blocks of the forecasting service."""
