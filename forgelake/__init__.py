"""A Spark warehouse for the public event archive of a code-hosting site."""
