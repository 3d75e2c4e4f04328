"""The lake's reports and jobs, each a function of (spark, lake folder) returning a DataFrame."""
