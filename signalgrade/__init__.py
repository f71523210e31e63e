"""signalgrade: service-quality incentive analytics on Spark DataFrames.

Providers of a fibre network are locked to a track each month (optical health or
on-time complaint resolution), scored against a target over a 16th-to-15th billing
cycle and paid a pro-rated bonus.  Every step is a DataFrame or Column function built
from Spark's built-in operators, so Catalyst plans and distributes the whole job.
"""

from signalgrade.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
