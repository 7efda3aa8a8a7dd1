"""tillflow: a PySpark retail point-of-sale pipeline from landed till files to gated marts."""

from tillflow.config import Config
from tillflow.plans.medallion import Medallion

__all__ = ["Config", "Medallion"]
