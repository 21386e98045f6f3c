"""Jobs that clean datasets, write the outputs and log each run."""
