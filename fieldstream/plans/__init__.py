"""Predefined reports: functions that take a session, a data folder and plain arguments, which `season` supplies.

Plans that modify tables are dry runs. They operate on a copy in the scratch folder and leave the data folder
unchanged; to persist the changes, run the job directly on a warehouse. Exports are also written to the scratch folder
unless an output folder is given. Read-only plans accept a warehouse in place of the data folder.
"""
