"""Named queries and jobs, each a function of a Spark session and a table folder."""
