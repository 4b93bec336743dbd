SELECT unnest(range(1, 9))::INT AS display_order,
       unnest(['Champions', 'Loyal Customers', 'Potential Loyalists', 'New Customers',
               'Need Attention', 'At Risk', 'About To Sleep', 'Hibernating']) AS segment
