"""``DataFrame -> DataFrame`` building blocks, composed by the jobs in ``cadence.plans``."""
