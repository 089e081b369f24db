"""Plans: end-to-end jobs.  Each ``run_*`` function takes (spark, root), reads
the tables below ``root`` and returns the job's result DataFrame."""
