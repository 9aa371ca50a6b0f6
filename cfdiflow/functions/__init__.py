"""Column functions shared by the jobs: text keys, money, ranking."""
