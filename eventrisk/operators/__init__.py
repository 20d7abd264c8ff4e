"""DataFrame-in, DataFrame-out building blocks of the event-risk jobs."""
