"""The programme's cleaning rules as lazy DataFrame plans. Nothing here reads, writes or runs a job."""
