"""The modelling workflow: five stages from raw accounts to saved models and reports."""
