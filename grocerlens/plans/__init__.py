"""The store's analyses, composed from Spark operations and the operators package."""
