"""Low-level building blocks: SQL expressions and vectorised kernels that run on executors."""
