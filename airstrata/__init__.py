"""A bronze, silver and gold warehouse for hourly air-quality readings, on Spark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
