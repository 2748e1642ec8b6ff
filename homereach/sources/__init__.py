"""Read and clean the raw inputs: home values, rents, incomes and their change feeds."""
