"""MLlib models of next-period outflow: scaling, fitting, tuning, evaluation, storage."""
