"""Ready-made jobs: each reads the tables it needs from a data folder and
returns the result as a DataFrame, composing the operators of the package."""
