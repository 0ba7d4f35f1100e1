"""Reverse ETL to the CRM: select the records to sync, build their requests and deliver them."""
