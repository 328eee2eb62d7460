SELECT DISTINCT txn_id, prod_id FROM retail_sales
