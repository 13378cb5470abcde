"""Jobs over a folder of model tables: reports, loads, audits and labelling runs."""
