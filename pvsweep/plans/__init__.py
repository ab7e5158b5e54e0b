"""Job plans: the stages shared by the cleaning job and its reports, and the named jobs."""
