"""DataFrame operators over flow tables. Each takes and returns a DataFrame and
composes with ``DataFrame.transform``."""
