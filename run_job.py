"""Start a job with spark-submit: ``spark-submit run_job.py <job> <raw-folder> <output-path>``."""

from cinetrail.__main__ import main

if __name__ == "__main__":
    main()
